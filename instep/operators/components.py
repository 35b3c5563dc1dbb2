"""Connected components by randomised contraction.

Each pass merges every node into its minimum-hash neighbour and materializes the contracted graph,
until no edges remain. In expectation the graph shrinks by a constant factor per pass regardless
of node ID order, so a chain of n nodes takes about log n passes. See Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from instep.operators.skew import salted_join
from instep.sources.scratch import materialize

# With a fixed hash seed, a star graph contracts in two passes regardless of its number of leaves.
_PASSES_PER_SEED = 3


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each distinct edge in both directions, dropping self-loops."""
    src, dst = (col(column) for column in edges.columns)
    both_directions = array(
        struct(src.alias("node"), dst.alias("neighbour")),
        struct(dst.alias("node"), src.alias("neighbour")),
    )
    return edges.where(src != dst).select(inline(both_directions)).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    neighbour_hash = xxhash64(lit(seed), "neighbour")
    min_hash_df = edges.groupBy("node").agg(
        min_by("neighbour", neighbour_hash).alias("neighbour")
    )
    label = when(neighbour_hash < xxhash64(lit(seed), "node"), col("neighbour"))
    return min_hash_df.select("node", label.otherwise(col("node")).alias("component"))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace node IDs in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = salted_join(df, labels.toDF(column, "_label"), [column], "left", like)
    return joined_df.withColumn(column, coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``, a two-column edge list.

    Each component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    graph = materialize(_symmetrise_edges(edges))
    mappings = [_min_hash_neighbours(graph, seed=0)]
    while True:
        canonical_edges = graph.where(col("node") < col("neighbour"))
        contracted_edges = _relabel(
            _relabel(canonical_edges, "node", mappings[-1]),
            "neighbour",
            mappings[-1],
            canonical_edges,
        )
        graph = materialize(_symmetrise_edges(contracted_edges))
        if graph.isEmpty():
            break
        mappings.append(
            _min_hash_neighbours(graph, seed=len(mappings) // _PASSES_PER_SEED)
        )

    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels
