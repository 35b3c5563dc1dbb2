"""Vectorised text processing with numpy arrays of code points and word hashes.

Texts are processed in small blocks. A text is never split, so a task needs about 50 bytes of
memory per character of its longest text.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from instep.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, sizes_to_offsets

Batches = Iterator[pa.RecordBatch]

SPACE, SYMBOL, DIGIT, LETTER, CAPITAL = range(5)

# Spark defaults to 64 MB batches, and each running task holds several copies off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 19

BLOCK_ROW_BITS = 12
_BLOCK_BYTES = 1 << 17
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def _build_character_classes() -> np.ndarray:
    all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    classes = np.full(len(all_chars), SYMBOL, np.uint8)
    classes[np.char.isspace(all_chars)] = SPACE
    classes[np.char.isalnum(all_chars)] = DIGIT
    classes[np.char.isalpha(all_chars)] = LETTER
    classes[(classes == LETTER) & np.char.isupper(all_chars)] = CAPITAL
    return classes


CHARACTER_CLASSES = _build_character_classes()


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into slices capped at a few thousand rows and ``max_bytes`` plus one text."""
    offsets = sizes_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)))[:-1]
    block_ids = offsets // max_bytes + (np.arange(len(texts)) >> BLOCK_ROW_BITS)
    boundaries = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(texts)]))


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [(text or b"").decode(errors="replace") for text in raw]


def iter_text_blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield the decoded texts in order, in blocks whose arrays fit in the CPU cache."""
    return (decode_texts(texts[rows]) for rows in iter_slices(texts, _BLOCK_BYTES))


def _use_small_batches(spark: SparkSession) -> None:
    """Reduce the Arrow batch size, unless it is already configured for the session."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text_partitions(
    texts: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing rows with ``schema``."""
    _use_small_batches(texts.sparkSession)
    return texts.mapInArrow(func, schema)


def map_text_blocks(
    func: Callable[[list[str]], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to each block of texts in an Arrow UDF, producing a ``return_type`` column."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in iter_text_blocks(texts)])

    _use_small_batches(SparkSession.active())
    return arrow_udf(process_batch, return_type)(text)


def to_code_points(texts: list[str]) -> Ragged:
    """Return the code points of each text, padded with a space on both sides."""
    joined = "".join(f" {text} " for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return Ragged(code_points, sizes_to_offsets([len(text) + 2 for text in texts]))


def find_spans(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each run of the same non-zero class.

    The first and last elements of ``classes`` must be zero.
    """
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    start_idx = np.flatnonzero(classes[boundaries])
    return boundaries[start_idx], boundaries[start_idx + 1]


def span_hashes(texts: Ragged, starts: np.ndarray, stops: np.ndarray) -> Ragged:
    """Return a position-independent hash of each span's characters, grouped by text."""
    count = len(texts.values)
    prefix_sums = np.cumsum(np.cumprod(np.full(count, GOLDEN_GAMMA)) * texts.values)
    inverse_powers = np.cumprod(np.full(count, _GOLDEN_INVERSE))[starts]
    hashes = mix64((prefix_sums[stops - 1] - prefix_sums[starts - 1]) * inverse_powers)
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))
