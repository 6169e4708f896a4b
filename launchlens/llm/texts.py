"""Vectorized tokenization and hashing of words and lines over the raw bytes of an Arrow text column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from launchlens.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    counts_to_positions,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process at most this much text at a time (or one oversized text), so memory use is independent of batch size.
MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1 << 14

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def iter_text_slices(
    column: pa.Array, max_bytes: int = MAX_SLICE_BYTES, most_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Split a text column into consecutive slices of bounded size. An oversized text gets its own slice."""
    return iter_slices_by_size(
        pc.binary_length(column).fill_null(0).to_numpy(), max_bytes, most_rows
    )


def iter_slices_by_size(
    sizes: np.ndarray, max_bytes: int = MAX_SLICE_BYTES, most_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Split rows with the given byte sizes into consecutive bounded slices. An oversized row gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + most_rows)
        yield slice(start, stop)
        start = stop


def to_python_strings(column: pa.Array) -> list[str]:
    """Decode a text column to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        (data or b"").decode(errors="replace")
        for data in column.cast(pa.large_binary()).to_pylist()
    ]


class TextBatch:
    """Newline-terminated texts concatenated into one byte buffer. Word indices are global to the batch.

    Attributes:
        data: The concatenated bytes. A null text is treated as empty.
        offsets: The start offset of each text in ``data``.
        starts, ends: The start and exclusive end byte offsets of each word.
        word_offsets: The index of each text's first word.
    """

    def __init__(self, column: pa.Array, lower_case: bool = False):
        """Tokenize ``column`` into words. ``lower_case`` affects ASCII letters only."""
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        raw = (
            (pc.ascii_lower(column) if lower_case else column)
            .cast(pa.large_binary())
            .fill_null(empty)
        )
        terminated = pc.binary_join_element_wise(raw, empty, newline)
        self.offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(column) + 1)
        size = int(self.offsets[-1])
        padded = np.concatenate(
            [
                np.frombuffer(terminated.buffers()[2], np.uint8, size),
                np.zeros(8, np.uint8),
            ]
        )
        self.data = padded[:size]
        self._eight_bytes_at = np.ndarray(size, "<u8", padded, strides=(1,))

        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.word_offsets = np.searchsorted(self.starts, self.offsets)
        self.word_counts = np.diff(self.word_offsets)

    def __len__(self) -> int:
        return len(self.word_counts)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each text that are selected by a boolean mask over ``data``."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span, computed in 8-byte blocks."""
        lengths = ends - starts
        hashes = mix64(
            self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, extra_block_counts)
        block_offsets = 8 * (counts_to_positions(extra_block_counts) + 1)
        blocks = (
            self._eight_bytes_at[starts[span_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks ^ mix64(block_offsets)),
            counts_to_offsets(extra_block_counts)[:-1],
        )
        return mix64(hashes)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_parent_indices(self.word_counts)

    @cached_property
    def words_left(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.word_offsets[1:], self.word_counts) - np.arange(
            len(self.starts)
        )

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of code points in each word."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        word_indices = np.searchsorted(self.starts, continuation_offsets, "right") - 1
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.starts))
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.byte_hashes(self.starts, self.ends)

    @cached_property
    def _rolling_state(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(
                np.full(
                    len(self.starts),
                    pow(_ROLLING_HASH_BASE, exponent, 1 << 64),
                    np.uint64,
                )
            )
            for exponent in (1, -1)
        )
        return (
            counts_to_offsets((self.word_hashes * powers).view(np.int64)).view(
                np.uint64
            ),
            inverse_powers,
        )

    def window_hashes(
        self, window_starts: np.ndarray, length: int | np.ndarray
    ) -> np.ndarray:
        """Return the rolling hash of ``length`` words at each of ``window_starts``. All lengths share one prefix sum."""
        prefix_sums, inverse_powers = self._rolling_state
        return mix64(
            (prefix_sums[window_starts + length] - prefix_sums[window_starts])
            * inverse_powers[window_starts]
        )
