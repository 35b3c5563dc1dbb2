"""Weighted MinHash signatures of word shingles, computed with DartMinHash.

Each element seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart
hits a set if it falls within the weight of its element. Each dart maps to one signature coordinate,
which stores the minimum rank among its hits. Two sets match at a coordinate with probability equal
to their weighted Jaccard similarity. Only low-rank darts need to be generated, so a signature of k
coordinates costs about n + k log k hashes rather than n * k. See Christiani, "DartMinHash: fast
sketching for weighted sets", 2020.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from instep.llm.arrays import GOLDEN_GAMMA, Ragged, ragged_indices, mix64
from instep.llm.text import (
    BLOCK_ROW_BITS,
    CHARACTER_CLASSES,
    SPACE,
    to_code_points,
    span_hashes,
    find_spans,
)

_ELEMENT_BITS = 64 - BLOCK_ROW_BITS

# Lookup table from a 16-bit hash to the Poisson-distributed number of darts in a unit area.
_POISSON_DART_COUNTS = np.searchsorted(
    list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12))),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def weighted_shingles(texts: list[str], shingle_size: int) -> tuple[Ragged, np.ndarray]:
    """Return the distinct shingle hashes and their counts for each text in a block.

    Texts are lowercased and split on whitespace. A text with fewer than ``shingle_size`` words,
    including an empty one, produces a single shingle.
    """
    code_points = to_code_points([text.lower() for text in texts])
    word_hashes = span_hashes(
        code_points, *find_spans(CHARACTER_CLASSES.take(code_points.values) != SPACE)
    )
    shingles = word_hashes.padded(shingle_size).ngrams(shingle_size)
    keys = (
        shingles.owners().view(np.uint64) << _ELEMENT_BITS
        | shingles.values >> BLOCK_ROW_BITS
    )
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(
        (keys >> _ELEMENT_BITS).view(np.int64), np.arange(len(texts) + 1)
    )
    return Ragged(keys & np.uint64((1 << _ELEMENT_BITS) - 1), offsets), counts


def _derive_hashes(hashes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Derive an independent hash from each (hash, index) pair."""
    return mix64(hashes + (indices + 1).view(np.uint64) * GOLDEN_GAMMA)


def occurrence_hashes(sets: Ragged, counts: np.ndarray) -> Ragged:
    """Return one hash per occurrence, reducing weighted Jaccard similarity to unweighted."""
    element_idx, occurrence_idx = ragged_indices(counts)
    hashes = _derive_hashes(sets.values[element_idx], occurrence_idx).view(np.int64)
    return Ragged(hashes, np.searchsorted(element_idx, sets.offsets))


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Generate the darts within each element's weight and rank limit.

    Returns the element index, rank and a 16-bit hash for each dart.

    Region r starts at weight 2^r - 1 and has width 2^r. It is split along the rank axis into
    unit-area strips, so a large weight needs few regions and a low rank limit needs few strips.
    """
    element_idx, region = ragged_indices(
        np.ceil(np.log2(weights + 1.0)).astype(np.int64)
    )
    width = 1 << region
    strip_limits = rank_limits[element_idx] * width
    weight_limits = (weights[element_idx] + 1) / width - 1

    region_idx, strip = ragged_indices(np.ceil(strip_limits).astype(np.int64))
    strip_hashes = _derive_hashes(
        _derive_hashes(elements[element_idx], region)[region_idx], strip
    )
    strip_idx, dart_idx = ragged_indices(
        _POISSON_DART_COUNTS.take((strip_hashes >> 48).view(np.int64))
    )
    darts = _derive_hashes(strip_hashes[strip_idx], dart_idx).view(np.int64)
    region_idx = region_idx[strip_idx]

    rank_pos = strip[strip_idx] + (darts & 0xFFFFFFFF) / (1 << 32)
    weight_pos = (darts >> 32 & 0xFFFF) / (1 << 16)
    hits = np.flatnonzero(
        (rank_pos < strip_limits[region_idx]) & (weight_pos < weight_limits[region_idx])
    )
    region_idx = region_idx[hits]
    return (
        element_idx[region_idx],
        rank_pos[hits] / width[region_idx],
        darts[hits] >> 48 & 0xFFFF,
    )


def minhash_signatures(sets: Ragged, weights: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum dart rank for each set and coordinate. The rank identifies the dart.

    Weights must be positive and sets non-empty. A set with an unfilled coordinate is retried with
    double the rank limit, so the result does not depend on the initial limit.
    """
    set_idx = sets.owners()
    rank_limits = size * (math.log(size) + 2) / np.bincount(set_idx, weights, len(sets))
    min_ranks = np.full((len(sets), size), np.inf)
    pending = np.arange(len(set_idx))
    while len(pending):
        element_idx, rank, bits = _generate_darts(
            sets.values[pending], weights[pending], rank_limits[set_idx[pending]]
        )
        np.minimum.at(
            min_ranks.ravel(),
            set_idx[pending][element_idx] * size + (bits * size >> 16),
            rank,
        )
        pending = np.flatnonzero(np.isinf(min_ranks).any(axis=1)[set_idx])
        rank_limits *= 2
    return min_ranks


def lsh_band_keys(
    sets: Ragged, weights: np.ndarray, bands: int, band_size: int
) -> Ragged:
    """Return one LSH key per band of ``band_size`` signature coordinates for each set."""
    signatures = minhash_signatures(sets, weights, bands * band_size).view(np.uint64)
    keys = (
        _derive_hashes(signatures, np.arange(bands * band_size))
        .reshape(-1, band_size)
        .sum(axis=1)
    )
    return Ragged(keys.view(np.int64), np.arange(len(sets) + 1) * bands)
