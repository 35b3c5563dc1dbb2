"""Utilities for embedding vectors as Spark columns and as numpy matrices within a task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from instep.llm.arrays import Ragged


def is_finite(vector: Column | str) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return coalesce(all_finite, lit(False))


def l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit L2 norm, zero-padding them to the same dimension."""
    rows = Ragged.from_arrow(vectors)
    dim = rows.sizes.max(initial=1)
    matrix = rows.padded(dim).values.reshape(-1, dim)
    # Divide by the largest absolute component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities between the unit-norm rows of ``left`` and ``right``."""
    dim = min(left.shape[1], right.shape[1])
    return left[:, :dim] @ right[:, :dim].T


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
