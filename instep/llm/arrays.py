"""Small numpy helpers for the work inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, so that every bit depends on all the others."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where runs of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of runs of these sizes: the number of its run, and its place there."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - sizes_to_offsets(sizes)[run]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each pair in place. ``roots`` holds the least member of everyone's set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := roots[roots], roots):
            roots[:] = jumped


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
        return cls(np.asarray(pc.list_flatten(lists)), sizes_to_offsets(sizes))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Add up one integer or truth value per value, row by row."""
        return np.diff(sizes_to_offsets(amounts)[self.offsets])

    def where(self, keep: np.ndarray) -> Ragged:
        """The same rows, with only the marked values."""
        places = np.flatnonzero(keep)
        return Ragged(self.values[places], np.searchsorted(places, self.offsets))

    def padded(self, width: int) -> Ragged:
        """The same rows, with zeros after those that are shorter than ``width``."""
        offsets = sizes_to_offsets(np.maximum(self.sizes, width))
        shifts = np.repeat((offsets - self.offsets)[:-1], self.sizes)
        values = np.zeros(offsets[-1], self.values.dtype)
        values[np.arange(len(shifts)) + shifts] = self.values
        return Ragged(values, offsets)

    def ngrams(self, order: int) -> Ragged:
        """A hash of every ``order`` consecutive values of a row."""
        count = max(len(self.values) - order + 1, 0)
        hashes = self.values[:count].astype(np.uint64)
        within_row = np.ones(len(self.values), bool)
        for step in range(1, order):
            hashes *= GOLDEN_GAMMA
            hashes += self.values[step : step + count]
            within_row[self.offsets[self.offsets >= step] - step] = False
        sizes = np.maximum(self.sizes - order + 1, 0)
        return Ragged(mix64(hashes[within_row[:count]]), sizes_to_offsets(sizes))
