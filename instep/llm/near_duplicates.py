"""Near-duplicate detection using LSH banding of DartMinHash signatures.

Documents that share a band go into the same bucket, and every link is verified on their shingles.
No link within a bucket is missed, and no bucket is expanded into all pairs:

1. Deduplicate identical texts.
2. Compare each text with one pivot, the most central text in its buckets, and cluster the matches.
   This resolves a near-duplicate group of any size in linear time.
3. In buckets that still have multiple clusters, prune texts that share too few shingles with other
   clusters to reach the threshold. This eliminates texts that only have a passage in common.
4. Compare the remaining candidates exactly, in bounded-size tiles that return a spanning forest.

Texts are read a second time only to shingle those that share a bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from instep.llm.arrays import Ragged, union_sets
from instep.llm.dart_minhash import lsh_band_keys, occurrence_hashes, weighted_shingles
from instep.llm.frames import (
    with_join_hint,
    restore_input_columns,
    join_lookup,
    alias_input_columns,
)
from instep.llm.text import map_text_blocks
from instep.operators.components import connected_components
from instep.operators.skew import salted_join
from instep.sources.scratch import materialize

# Allows for floating-point error when multiplying a threshold such as 0.8 by a shingle count.
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and tile sizes for near-duplicate detection.

    Two texts are linked if the frequency-weighted Jaccard similarity of their shingles, each
    ``words`` words long, is at least ``threshold``. A pair with similarity s shares no band with
    probability (1 - s^rows)^bands: by default 1 in 20,000 at 0.8, and 1 in 5 billion at 0.9. A tile
    has up to ``tile_probes`` probe texts and about ``tile_shingles`` shingles on each side.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 25
    rows: int = 5
    tile_probes: int = 256
    tile_shingles: int = 500_000

    def buckets(self, text: str) -> Column:
        """Return the LSH bucket key for each band of the text's signature."""

        def compute(texts: list[str]) -> pa.Array:
            weighted = weighted_shingles(texts, self.words)
            return lsh_band_keys(*weighted, self.bands, self.rows).to_arrow()

        return map_text_blocks(compute, "array<bigint>", text)

    def shingles(self, text: str) -> Column:
        """Return a distinct hash for each occurrence of each shingle in the text."""

        def compute(texts: list[str]) -> pa.Array:
            return occurrence_hashes(*weighted_shingles(texts, self.words)).to_arrow()

        return map_text_blocks(compute, "array<bigint>", text)

    def reached(self, intersection_size, union_size):
        """Check whether Jaccard similarity meets the threshold. Accepts Columns or NumPy arrays."""
        return intersection_size >= union_size * self.threshold - _TOLERANCE


DEFAULT_SIMILARITY = SimilarityConfig()


def _deduplicate_exact(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text with its minimum id, and links from its duplicates to that id."""
    unique_texts = materialize(
        signatures.groupBy("text_hash", "buckets").agg(
            (F.min("id") != F.max("id")).alias("copied"), F.min("id").alias("id")
        )
    )
    # The text hash and the signature hash together form a 128-bit fingerprint.
    fingerprint = array("text_hash", xxhash64("buckets")).alias("fingerprint")
    canonical_ids = unique_texts.where("copied").select(
        fingerprint, col("id").alias("other")
    )
    duplicates = join_lookup(
        signatures.select(fingerprint, "id"), canonical_ids, ["fingerprint"]
    )
    return unique_texts, duplicates.select("id", "other")


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Return members of multi-text buckets; ``company`` sums those buckets' sizes for each id."""
    members = texts.select(explode("buckets").alias("bucket"), "id")
    bucket_sizes = members.groupBy("bucket").count().where(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("id"))
    return materialize(
        join_lookup(members, bucket_sizes, ["bucket"]).select(
            "bucket", "id", centrality.alias("company")
        )
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Select each id's pivot: the most central text (highest ``company``) in any of its buckets."""
    bucket_pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "id")).alias("best")
    )
    pivots = (
        join_lookup(members, bucket_pivots, ["bucket"])
        .groupBy("id")
        .agg(F.max("best").alias("best"))
    )
    return materialize(pivots.select("id", col("best.id").alias("pivot")))


def _assign_clusters(
    docs: DataFrame, pivots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's ``shingles`` and ``cluster``: its pivot if they match, else its own id."""
    texts = docs.join(with_join_hint(pivots), "id").distinct()
    shingled = materialize(
        texts.withColumn("shingles", similarity.shingles("text")).drop("text")
    )
    pivot_shingles = shingled.select(
        col("id").alias("pivot"), col("shingles").alias("theirs")
    )
    overlap = F.size(array_intersect("shingles", "theirs"))
    matches_pivot = similarity.reached(
        overlap, F.size("shingles") + F.size("theirs") - overlap
    )
    cluster = when(matches_pivot, col("pivot")).otherwise(col("id")).alias("cluster")
    pivot_pairs = salted_join(shingled, pivot_shingles, ["pivot"])
    return materialize(pivot_pairs.select("id", cluster, "shingles"))


def _multi_cluster_bucket_members(
    members: DataFrame, clustered: DataFrame
) -> DataFrame:
    """Return the ids in multi-cluster buckets, with each bucket's largest cluster as ``host``."""
    member_clusters = materialize(
        members.select("bucket", "id").join(clustered.drop("shingles"), "id")
    )
    largest_clusters = (
        member_clusters.groupBy("bucket", "cluster")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "cluster")).alias("largest"),
            count("*").alias("clusters"),
        )
        .where(col("clusters") > 1)
        .select("bucket", col("largest.cluster").alias("host"))
    )
    return (
        join_lookup(member_clusters, largest_clusters, ["bucket"])
        .select("host", "id")
        .distinct()
    )


def _filter_link_candidates(
    clustered: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep texts sharing enough shingles with other clusters to link, with no false negatives."""
    text_shingles = clustered.select(
        "id",
        "cluster",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    cross_cluster_shingles = (
        text_shingles.groupBy("shingle")
        .agg((F.min("cluster") != F.max("cluster")).alias("widespread"))
        .where("widespread")
    )
    candidates = (
        join_lookup(text_shingles, cross_cluster_shingles, ["shingle"])
        .groupBy("id", "size")
        .count()
        .where(similarity.reached(col("count"), col("size")))
    )
    return materialize(clustered.join(candidates, "id", "left_semi"))


def _build_tiles(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Tile each ``host`` group: probes (texts from other clusters) by row, all texts by column."""
    is_probe = col("cluster") != col("host")
    size = F.size("shingles")
    num_rows = greatest(
        count_if(is_probe) / similarity.tile_probes,
        F.sum(when(is_probe, size)) / similarity.tile_shingles,
    )
    grids = candidates.groupBy("host").agg(
        ceil(num_rows).alias("rows"),
        ceil(F.sum(size) / similarity.tile_shingles).alias("columns"),
    )

    def hash_to_index(dimension: str) -> Column:
        return pmod(xxhash64(lit(dimension), "id"), dimension)

    def make_tile(row: Column, column: Column, as_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(as_probe).alias("probes")
        )

    all_rows, all_columns = (sequence(lit(0), col(n) - 1) for n in ("rows", "columns"))
    target_tiles = transform(
        all_rows, lambda row: make_tile(row, hash_to_index("columns"), False)
    )
    probe_tiles = transform(
        all_columns, lambda column: make_tile(hash_to_index("rows"), column, True)
    )
    tiles = when(is_probe, concat(target_tiles, probe_tiles)).otherwise(target_tiles)
    return join_lookup(candidates, grids, ["host"]).select(
        "host", "cluster", "shingles", inline(tiles)
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each probe with every text in the tile; return a spanning forest of linked clusters."""
    shingle_sets = Ragged.from_arrow(tile["shingles"])
    unique_shingles, shingle_indices = np.unique(
        shingle_sets.values, return_inverse=True
    )
    shingle_sets, sizes = (
        Ragged(shingle_indices, shingle_sets.offsets),
        shingle_sets.sizes,
    )
    clusters = tile["cluster"].combine_chunks().dictionary_encode()
    cluster_indices = clusters.indices.to_numpy()
    roots = np.arange(len(clusters.dictionary))
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        if not roots.any():
            break
        in_probe = np.zeros(len(unique_shingles), bool)
        in_probe[shingle_sets[probe]] = True
        overlap = shingle_sets.totals(in_probe[shingle_indices])
        linked = cluster_indices[
            similarity.reached(overlap, sizes + sizes[probe] - overlap)
        ]
        union_sets(roots, linked, np.full(len(linked), cluster_indices[probe]))
    forest = pa.table(
        {"id": clusters.dictionary, "other": clusters.dictionary.take(roots)}
    )
    return forest.filter(roots != np.arange(len(roots)))


def _find_cross_cluster_links(
    members: DataFrame, clustered: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links connecting clusters that have matching texts in the same bucket."""

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, similarity)

    empty_links = clustered.select("id", col("cluster").alias("other")).limit(0)
    candidates = materialize(
        clustered.join(
            _multi_cluster_bucket_members(members, clustered), "id", "left_semi"
        )
    )
    if (
        candidates.isEmpty()
        or (candidates := _filter_link_candidates(candidates, similarity)).isEmpty()
    ):
        return empty_links
    tiles = _build_tiles(
        materialize(
            _multi_cluster_bucket_members(members, candidates).join(candidates, "id")
        ),
        similarity,
    )
    return tiles.groupBy("host", "row", "column").applyInArrow(
        link_tile, empty_links.schema
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``id`` to ``least``, the minimum id in its connected component.

    ``links`` holds edges between ``id`` and ``other``. Nearly all point to a hub: from a duplicate
    to its canonical id or from a text to its pivot. Each id is first contracted into its lowest hub
    id, so connected components only iterates over the few links between hubs, whatever the group size.
    """
    endpoints = links.where(col("id") != col("other")).select(
        explode(array("id", "other")).alias("id"), "other"
    )
    hub = F.min("other").over(Window.partitionBy("id"))
    edges = materialize(endpoints.distinct().withColumn("hub", hub))
    hub_components = connected_components(edges.select("hub", "other")).toDF(
        "hub", "component"
    )
    nodes = join_lookup(
        edges.where(col("hub") == col("other")), hub_components, ["hub"], "left"
    )
    nodes = materialize(
        nodes.select("id", coalesce("component", "hub").alias("component"))
    )
    min_ids = nodes.groupBy("component").agg(F.min("id").alias("least"))
    return join_lookup(nodes, min_ids, ["component"]).select("id", "least")


def _find_canonical_ids(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each ``id`` whose ``text`` has near duplicates to ``least``, its class's minimum id."""
    docs = docs.select("id", "text").dropna()
    signatures = docs.select(
        "id",
        xxhash64("text").alias("text_hash"),
        similarity.buckets("text").alias("buckets"),
    )
    unique_texts, exact_links = _deduplicate_exact(materialize(signatures))
    members = _shared_buckets(unique_texts)
    clustered = _assign_clusters(docs, _select_pivots(members), similarity)
    cross_cluster_links = _find_cross_cluster_links(members, clustered, similarity)
    return find_component_roots(
        exact_links.union(clustered.select("id", "cluster")).union(cross_cluster_links)
    )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (its connected component's minimum id) and ``kept`` flag.

    Matching ignores case and whitespace differences. A text shorter than one shingle only matches
    texts with the same words, so empty and blank texts form one class. Rows with a null text or id
    never match. Rows with the same id are treated as one document, which can match on any of their
    texts, and all of them are returned. Other columns are ignored.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    class_id = coalesce("least", "id")
    return join_lookup(
        texts.select("id"), _find_canonical_ids(texts, similarity), ["id"], "left"
    ).select(
        col("id").alias(id_column),
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per class from :func:`near_duplicate_classes`, with exactly the input columns.

    The row with the minimum id is kept, with ties broken by the greatest text. All rows with a
    null id are kept.
    """
    aliased_docs = alias_input_columns(docs, id=col(id_column), text=col(text_column))
    duplicates = _find_canonical_ids(aliased_docs, similarity).where(
        col("id") != col("least")
    )
    repeated_ids = aliased_docs.groupBy("id").count().where(col("count") > 1).dropna()
    affected_ids = materialize(
        duplicates.select("id", lit(True).alias("lost"))
        .union(repeated_ids.select("id", lit(False)))
        .groupBy("id")
        .agg(bool_or("lost").alias("lost"))
    )
    deduplicated = aliased_docs.join(with_join_hint(affected_ids), "id", "left_anti")
    tied_ids = affected_ids.where(~col("lost"))
    if not tied_ids.isEmpty():
        tiebreaker = struct("text", to_json(struct(*aliased_docs.columns)))
        representatives = (
            aliased_docs.join(with_join_hint(tied_ids), "id", "left_semi")
            .groupBy("id")
            .agg(max_by(struct(*aliased_docs.columns), tiebreaker).alias("row"))
        )
        deduplicated = deduplicated.unionByName(representatives.select("row.*"))
    return restore_input_columns(deduplicated, docs)
