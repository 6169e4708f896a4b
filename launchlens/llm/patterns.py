"""Regex split patterns that use tiktoken's definitions of letters, numbers and whitespace.

Each regex engine follows its own Unicode version, and thousands of characters are letters in one version but
unassigned in another. Each character class is therefore read once from tiktoken's engine and inlined into the
pattern as explicit code point ranges, so splitting does not depend on what is installed on the executors.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import tiktoken

from launchlens.llm.arrays import run_offsets

MAX_BMP_CODE_POINT = 0xFFFF

_CHAR_CLASS_PATTERN = r"\\[pP]\{\w+\}|\\[sSdDwW]"
# Avoid functools.cache: it is pickled by name, which would require this package on the executors.
_range_cache: dict[str, list[tuple[int, int]]] = {}


def _get_code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return the inclusive code point ranges of a character class.

    An encoding that uses the class as its split pattern drops all non-matching characters.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    code_points = np.frombuffer(
        bytes(encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le"), "<u4"
    )
    offsets = run_offsets(code_points - np.arange(len(code_points)))
    return list(
        zip(code_points[offsets[:-1]].tolist(), code_points[offsets[1:] - 1].tolist())
    )


def expand_character_classes(pattern: str, max_code_point: int = sys.maxunicode) -> str:
    """Expand character classes into explicit ranges for Python's ``re``. Valid for text up to ``max_code_point``."""

    def expand_class(match: re.Match) -> str:
        if not re.fullmatch(_CHAR_CLASS_PATTERN, match[0]):
            return match[0]
        if match[0] not in _range_cache:
            _range_cache[match[0]] = _get_code_point_ranges(match[0])
        ranges = (
            (first, min(last, max_code_point)) for first, last in _range_cache[match[0]]
        )
        return "".join(
            rf"\U{first:08x}-\U{last:08x}" for first, last in ranges if first <= last
        )

    def rewrite_match(match: re.Match) -> str:
        if match[0].startswith("["):
            return re.sub(rf"{_CHAR_CLASS_PATTERN}|\\.", expand_class, match[0])
        return (
            f"[{expand_class(match)}]"
            if re.fullmatch(_CHAR_CLASS_PATTERN, match[0])
            else match[0]
        )

    return re.sub(
        rf"{_CHAR_CLASS_PATTERN}|\\.|\[(?:\\.|[^\]\\])*\]", rewrite_match, pattern
    )
