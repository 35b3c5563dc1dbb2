"""Exact top-k search by inner product over an inverted index, with MaxScore pruning.

Documents are hash-partitioned into shards of bounded size, and every query block runs against
every shard. Each shard computes an upper bound on each query term's score contribution. Terms whose
combined bounds fall below the k-th best score are non-essential: only the essential terms' postings
are traversed, and the others are probed for the remaining candidates. The per-shard top-k results
are then merged. See Turtle and Flood, "Query evaluation: strategies and optimizations", 1995.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from instep.llm.arrays import Ragged
from instep.llm.vectors import is_finite
from instep.sources.scratch import materialize

_CANDIDATES_PER_RESULT = 4


def quantised_terms(
    vectors: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantise dense vectors into ``id``, ``terms`` (indices) and ``weights`` (floor(scale * x)).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    return vectors.where(is_finite(vector_column)).select(
        col(id_column).alias("id"),
        transform(vector_column, lambda _, i: i.cast("bigint")).alias("terms"),
        transform(vector_column, lambda x: floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


class Shard:
    """An inverted index over a subset of documents, with postings sorted by term and document."""

    def __init__(self, ids: np.ndarray, terms: Ragged, weights: np.ndarray):
        self.ids = ids
        self._terms, term_idx = np.unique(terms.values, return_inverse=True)
        self._keys, key_idx = np.unique(
            term_idx * len(ids) + terms.owners(), return_inverse=True
        )
        self._weights = np.zeros(len(self._keys), np.int64)
        np.add.at(self._weights, key_idx, weights)
        self._documents = self._keys % len(ids)
        self._offsets = np.searchsorted(
            self._keys, np.arange(len(self._terms) + 1) * len(ids)
        )
        self._least = np.minimum.reduceat(self._weights, self._offsets[:-1])
        self._greatest = np.maximum.reduceat(self._weights, self._offsets[:-1])

    def postings(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the document indices and weights for a shard-local term index."""
        span = slice(self._offsets[term_idx], self._offsets[term_idx + 1])
        return self._documents[span], self._weights[span]

    def _probe(self, terms: np.ndarray | int, documents: np.ndarray) -> np.ndarray:
        """Look up term weights in documents by binary search, returning 0 for missing postings."""
        keys = terms * len(self.ids) + documents
        key_idx = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._weights[key_idx] * (self._keys[key_idx] == keys)

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort the query terms present in this shard by descending score upper bound.

        Returns their shard-local indices, their query weights and the suffix sums of the bounds.
        """
        found = np.searchsorted(self._terms, terms, "right") > np.searchsorted(
            self._terms, terms
        )
        terms = np.searchsorted(self._terms, terms[found])
        weights = weights[found]
        extremes = np.stack([self._least[terms], self._greatest[terms]])
        if np.abs(extremes * weights.astype(float)).max(axis=0).sum() >= 2.0**62:
            raise OverflowError("the weights are too large for 64-bit scores")
        bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(-bounds)
        return (
            terms[order],
            weights[order],
            np.append(np.cumsum(bounds[order][::-1])[::-1], 0),
        )

    def top_k(
        self, terms: np.ndarray, weights: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores among the document indices in ``candidates``."""
        terms, weights, remaining_bounds = self._by_bound(terms, weights)
        scores = np.zeros(len(self.ids), np.int64)
        threshold = np.iinfo(np.int64).min
        num_essential = 0
        while (
            num_essential < len(terms) and remaining_bounds[num_essential] >= threshold
        ):
            documents, doc_weights = self.postings(terms[num_essential])
            np.add.at(scores, documents, weights[num_essential] * doc_weights)
            num_essential += 1
            # At each power of two, fully score the top candidates to raise the pruning threshold.
            if num_essential.bit_count() == 1 and len(candidates) >= k:
                count = min(_CANDIDATES_PER_RESULT * k, len(candidates))
                top_candidates = candidates[
                    np.argpartition(scores[candidates], -count)[-count:]
                ]
                full_scores = weights @ self._probe(
                    terms[:, None], np.sort(top_candidates)
                )
                threshold = max(threshold, np.partition(full_scores, -k)[-k])

        scores = scores[candidates]
        for i in range(num_essential, len(terms)):
            competitive = np.flatnonzero(scores >= threshold - remaining_bounds[i])
            candidates = candidates[competitive]
            scores = scores[competitive] + weights[i] * self._probe(
                terms[i], candidates
            )
        meets_threshold = scores >= threshold
        ids = self.ids[candidates[meets_threshold]]
        scores = scores[meets_threshold]
        top_idx = np.lexsort((ids, -scores))[:k]
        return ids[top_idx], scores[top_idx]


def _partition_by_postings(
    df: DataFrame, target_size: int
) -> tuple[DataFrame, Column, Column]:
    """Deduplicate valid rows by id and assign hash partitions of about ``target_size`` postings.

    Returns the materialised rows, a partition id column and an array column of all partition ids.
    """
    vector = struct(
        *(col(name).cast("array<bigint>").alias(name) for name in ("terms", "weights"))
    )
    deduped = materialize(
        df.select(col("id").cast("bigint").alias("id"), vector.alias("vector"))
        .where(col("id").isNotNull() & (size("vector.terms") == size("vector.weights")))
        .where(
            forall(concat("vector.terms", "vector.weights"), lambda x: x.isNotNull())
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .select("id", "vector.*")
    )
    num_partitions = (
        deduped.agg(F.sum(size("terms") + 1)).first()[0] or 0
    ) // target_size + 1
    partition_id = pmod(xxhash64("id"), lit(num_partitions)).cast("int")
    return deduped, partition_id, sequence(lit(0), lit(num_partitions - 1))


def top_k_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    shard_postings: int = 500_000,
    block_postings: int = 250_000,
) -> DataFrame:
    """Return each query's top ``k`` documents: ``query_id``, 1-based ``rank``, ``id``, ``score``.

    Both inputs have an integer ``id`` and equal-length integer arrays of ``terms`` and ``weights``,
    which may be negative. The score is the inner product, so it is 0 without a common term. Ties go
    to the smaller id, and a query returns all documents if there are fewer than ``k``. With
    ``skip_own_id``, the document with the same id as the query is excluded. A task loads one shard
    and one query block, with about ``shard_postings`` and ``block_postings`` entries.

    Rows with a null anywhere in the three columns, or with arrays of unequal length, are dropped.
    Rows are deduplicated by id, keeping the smallest (terms, weights). Other columns are ignored.
    An empty input returns no rows, and weights that could overflow a score raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    documents, shard_id, all_shards = _partition_by_postings(documents, shard_postings)
    queries, block_id, all_blocks = _partition_by_postings(queries, block_postings)

    def search_shard(doc_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if doc_rows.num_rows:
            terms, weights = (
                Ragged.from_arrow(doc_rows[name]) for name in ("terms", "weights")
            )
            shard = Shard(doc_rows["id"].to_numpy(), terms, weights.values)
            terms, weights = (
                Ragged.from_arrow(query_rows[name]) for name in ("terms", "weights")
            )
            for row, query_id in enumerate(query_rows["id"].to_numpy()):
                candidates = np.flatnonzero((shard.ids != query_id) | (not skip_own_id))
                ids, scores = shard.top_k(terms[row], weights[row], candidates, k)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])

    shards = documents.withColumn("shard", shard_id).withColumn(
        "block", explode(all_blocks)
    )
    blocks = queries.withColumn("block", block_id).withColumn(
        "shard", explode(all_shards)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        shards.groupBy("shard", "block")
        .cogroup(blocks.groupBy("shard", "block"))
        .applyInArrow(search_shard, "query_id bigint, id bigint, score bigint")
        .select("query_id", rank.alias("rank"), "id", "score")
        .where(col("rank") <= k)
    )
