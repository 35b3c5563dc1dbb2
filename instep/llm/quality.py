"""Select documents that resemble a trusted target corpus using importance resampling.

Two bag-of-hashed-n-grams models are fitted, one on the target and one on the full raw corpus. Each
document is weighted by their likelihood ratio, and taking the top ``k`` log weights after adding
Gumbel noise gives a weighted sample without replacement. See Xie, Santurkar, Ma and Liang, "Data
selection for language models via importance resampling", NeurIPS 2023.

Only counts and keys are shuffled, never the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log

from instep.llm.arrays import Ragged, mix64
from instep.llm.frames import restore_input_columns, alias_input_columns, unit_hash
from instep.llm.text import (
    DIGIT,
    CHARACTER_CLASSES,
    SYMBOL,
    Batches,
    iter_text_blocks,
    to_code_points,
    map_text_partitions,
    map_text_blocks,
    span_hashes,
    find_spans,
)
from instep.operators.ordering import number_rows
from instep.sources.scratch import materialize

BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS

# Log weights are normalised to this many n-grams to avoid bias from document length.
PASSAGE_NGRAMS = 256

# Pseudocount added to both models, which shrinks each bucket's ratio towards 1.
_SMOOTHING = 20
# Log ratios are summed in fixed point at this resolution, so sums do not depend on block boundaries.
_UNIT = 2.0**-24


def ngram_buckets(texts: list[str]) -> list[Ragged]:
    """Return the hash buckets of each text's unigrams, bigrams and token-shape bigrams.

    A token is a run of alphanumeric characters or of symbols. A word's shape encodes the class of
    its first and last characters and whether it repeats the previous token; a symbol is its own
    shape. Shapes capture all-caps text, repeated words and navigation menus even for unseen words.
    """
    code_points = to_code_points(texts)
    char_classes = CHARACTER_CLASSES.take(code_points.values)
    starts, stops = find_spans(np.minimum(char_classes, DIGIT))
    tokens = span_hashes(code_points, starts, stops)

    is_repeat = np.zeros(len(starts) + 1, bool)
    is_repeat[1:-1] = tokens.values[1:] == tokens.values[:-1]
    is_repeat[tokens.offsets] = False
    word_shapes = (
        char_classes[starts] * 16 + char_classes[stops - 1] * 2 + is_repeat[:-1]
    )
    shapes = np.where(
        char_classes[starts] == SYMBOL,
        ~tokens.values,
        mix64(word_shapes.astype(np.uint64)),
    )

    feature_groups = (
        tokens,
        tokens.ngrams(2),
        Ragged(shapes, tokens.offsets).ngrams(2),
    )
    return [
        Ragged((f.values >> (64 - BUCKET_BITS)).view(np.int64), f.offsets)
        for f in feature_groups
    ]


def count_buckets(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits one row per non-empty bucket."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            for block in iter_text_blocks(batch.column(0)):
                for group in ngram_buckets(block):
                    np.add.at(counts, group.values, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = map_text_partitions(
        docs.select(text_column), count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(NUM_BUCKETS)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios of the target model to the raw corpus model."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, raw: DataFrame, target: DataFrame, text_column: str = "text"
    ) -> ImportanceModel:
        """Fit both n-gram models on all rows. The models are identical if the target has no text."""
        raw_counts = count_buckets(raw, text_column) + 1 / NUM_BUCKETS
        target_counts = count_buckets(target, text_column)
        raw_probs = raw_counts / raw_counts.sum()
        ratios = (target_counts + _SMOOTHING) / (
            raw_probs * target_counts.sum() + _SMOOTHING
        )
        return cls(np.log(ratios / (ratios @ raw_probs)))

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight over all of the text's n-grams, or null if it has none."""
        quantised_log_ratios = np.round(self.log_ratios / _UNIT).astype(np.int32)

        def compute_log_weights(texts: list[str]) -> pa.Array:
            feature_groups = ngram_buckets(texts)
            total = sum(
                group.totals(quantised_log_ratios.take(group.values))
                for group in feature_groups
            )
            count = sum(group.sizes for group in feature_groups)
            return pa.array(
                total * _UNIT * PASSAGE_NGRAMS / np.maximum(count, 1), mask=count == 0
            )

        return map_text_blocks(compute_log_weights, "double", text)


@dataclass(frozen=True)
class ResampleResult:
    """The result of importance resampling.

    ``decisions`` has the id, ``log_weight``, ``sample_key`` and ``kept`` flag of every input row.
    ``sample`` holds the selected rows, with exactly the input columns.
    """

    decisions: DataFrame
    sample: DataFrame


def _kth_largest_key(sample_keys: DataFrame, k: int) -> float | None:
    """Find the exact ``k``-th largest key by distributed sort, as ``k`` may be most of the corpus."""
    ranked = number_rows(
        sample_keys.select("sample_key").dropna(), [desc("sample_key")]
    )
    return ranked.where(col("position") <= k).agg(F.min("sample_key")).first()[0]


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    min_ratio: float = 0.8,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ResampleResult:
    """Sample ``k`` of ``docs`` without replacement, favouring those that resemble ``target``.

    ``k`` defaults to the number of documents whose geometric mean n-gram likelihood ratio (target
    to raw) is at least ``min_ratio``. The sample is then the size of the high-quality part of the
    corpus, and a corpus with no low-quality documents is kept in full.

    Null, empty and blank texts have a null weight and are never sampled. The noise is derived from
    the id, which may be null. Duplicate rows have equal keys, and all rows tied with the ``k``-th
    are kept. An empty target weights all texts equally. Other columns pass through unchanged.
    """
    model = ImportanceModel.fit(docs, target, text_column)
    gumbel_noise = -log(-log(unit_hash(lit(seed), "id")))
    scored = alias_input_columns(
        docs, id=col(id_column), log_weight=model.log_weight(text_column)
    )
    scored = scored.withColumn("sample_key", col("log_weight") + gumbel_noise)
    sample_keys = materialize(scored.select("id", "log_weight", "sample_key"))
    if k is None:
        k = sample_keys.where(
            col("log_weight") >= PASSAGE_NGRAMS * math.log(min_ratio)
        ).count()
    threshold = lit(_kth_largest_key(sample_keys, k)).cast("double")
    is_sampled = coalesce(col("sample_key") >= threshold, lit(False))
    return ResampleResult(
        decisions=sample_keys.withColumn("kept", is_sampled).withColumnRenamed(
            "id", id_column
        ),
        sample=restore_input_columns(scored.where(is_sampled), docs),
    )
