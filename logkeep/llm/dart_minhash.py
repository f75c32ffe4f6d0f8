"""DartMinHash (Christiani, 2020): signatures whose collision probability equals the weighted Jaccard similarity.

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the (weight, rank) quadrant. A dart
hits a weighted set if its weight is below that of its element. Every dart is assigned to one signature
coordinate, which stores the minimum rank among its hits. Only the lowest-ranked darts need to be generated: about
``k log k`` for ``k`` coordinates, whereas standard MinHash hashes every element ``k`` times.
"""

import math

import numpy as np

from logkeep.llm.arrays import hash_combine, run_indices, concat_ranges

# Poisson(1) CDF scaled to uint64. The number of bounds below a uniform hash is a Poisson(1) sample.
_POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)
# Layout of a dart's 64 bits, from high to low: rank within the cell, weight within the cell, signature coordinate.
_RANK_BITS = 36
_WEIGHT_BITS = 12
_COORDINATE_BITS = 16
_EMPTY_SLOT = ~np.uint64(0)


def dart_signatures(
    rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of ``size`` values for each row, given the hashes and positive weights of its elements."""
    # Each quadrant is divided into unit cells. A strip is the cells covering one unit of an element's weight.
    n_strips = np.ceil(weights).astype(np.int64)
    element = run_indices(n_strips)
    weight_offset = concat_ranges(0, n_strips)
    strip_hashes = hash_combine(elements[element], weight_offset)
    strip_rows = rows[element]
    weight_limits = np.ceil(
        np.minimum(weights[element] - weight_offset, 1) * (1 << _WEIGHT_BITS)
    ).astype(np.uint64)

    total_weights = np.bincount(rows, weights)
    signatures = np.full((len(total_weights), size), _EMPTY_SLOT)
    rank_offsets = np.zeros(len(total_weights), np.int64)
    target_darts = size * (math.log(size) + 1)
    while (
        is_incomplete := (signatures == _EMPTY_SLOT).any(axis=1) & (total_weights > 0)
    ).any():
        n_ranks = np.zeros_like(rank_offsets)
        n_ranks[is_incomplete] = np.ceil(target_darts / total_weights[is_incomplete])
        strip = run_indices(n_ranks[strip_rows])
        rank = concat_ranges(rank_offsets[strip_rows], n_ranks[strip_rows])
        cell_hashes = hash_combine(strip_hashes[strip], rank)
        n_darts = _poisson(cell_hashes)
        cell = run_indices(n_darts)
        darts = hash_combine(cell_hashes[cell], concat_ranges(0, n_darts))
        strip = strip[cell]

        is_hit = (darts >> _COORDINATE_BITS) & (1 << _WEIGHT_BITS) - 1 < weight_limits[
            strip
        ]
        coordinate = (darts & (1 << _COORDINATE_BITS) - 1) * size >> _COORDINATE_BITS
        exact_rank = rank[cell].view(np.uint64) << _RANK_BITS | darts >> 64 - _RANK_BITS
        slots = strip_rows[strip] * size + coordinate.view(np.int64)
        np.minimum.at(
            signatures.reshape(-1), slots, np.where(is_hit, exact_rank, _EMPTY_SLOT)
        )
        rank_offsets = rank_offsets + n_ranks
        target_darts = 2 * size
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band together with its index."""
    keys = np.arange(n_bands)[None, :]
    for values in signatures.reshape(len(signatures), n_bands, -1).transpose(2, 0, 1):
        keys = hash_combine(keys, values)
    return keys


def _poisson(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to Poisson(1) counts. Checking the first few bounds resolves nearly all, much faster than a search."""
    counts = sum((hashes > bound).view(np.int8) for bound in _POISSON_BOUNDS[:4])
    tail_indices = np.flatnonzero(counts == 4)
    counts[tail_indices] = np.searchsorted(_POISSON_BOUNDS, hashes[tail_indices])
    return counts
