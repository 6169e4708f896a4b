"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its parent list."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers, modulo 2**64."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_offsets(*sorted_arrays: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which every array is constant."""
    is_boundary = np.ones(len(sorted_arrays[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in sorted_arrays]
    )
    return np.flatnonzero(is_boundary)


def find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of all duplicated keys and, for each, the position of that key's first occurrence."""
    sort_order = np.argsort(keys)
    sorted_keys = keys[sort_order]
    equals_previous = np.concatenate(
        [[False], sorted_keys[1:] == sorted_keys[:-1], [False]]
    )
    positions = sort_order[np.flatnonzero(equals_previous[1:] | equals_previous[:-1])]
    group_offsets = run_offsets(keys[positions])
    return positions, np.repeat(
        np.minimum.reduceat(positions, group_offsets[:-1]), np.diff(group_offsets)
    )


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any half-open span."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
