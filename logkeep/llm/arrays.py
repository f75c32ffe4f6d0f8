"""NumPy helpers for hashing and for ragged data stored in flat arrays."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers."""
    return mix64(
        first.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
        + second.astype(np.uint64, copy=False)
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    range_offsets = offsets(sizes)
    return np.repeat(starts - range_offsets[:-1], sizes) + np.arange(range_offsets[-1])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts wherever any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def count_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, value) pairs and their counts. ``rows`` must be sorted in ascending order."""
    values = values.copy()
    for run in np.split(values, run_starts(rows)[1:]):
        run.sort()
    starts = run_starts(rows, values)
    return rows[starts], values[starts], np.diff(starts, append=len(values))


def find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)
