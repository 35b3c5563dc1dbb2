"""Exact near-duplicate clustering of embeddings using dual-tree traversal of cover trees.

Spark handles the top level of the tree. Distinct vectors are partitioned into cells by the nearest
of a set of well-separated centres, large cells are split into blocks of bounded size, and a cover
tree is built per block. Two blocks are compared only if their cells' covering radii allow a link.
Each comparison traverses both trees and returns link counts and a spanning forest instead of all
pairs, so a dense cluster produces no more rows than it has members.

There are no false negatives. Pruning is effective when vectors are clustered or have low intrinsic
dimension. For uniformly distributed high-dimensional vectors, nothing can be pruned and the runtime
is quadratic.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from instep.llm.arrays import ragged_indices, sizes_to_offsets, union_sets
from instep.llm.cover_tree import SLACK, CoverTree, find_linked_node_pairs
from instep.llm.frames import join_lookup, unit_hash
from instep.llm.vectors import chord_distance, cosines, is_finite, l2_normalise
from instep.operators.components import connected_components
from instep.sources.scratch import materialize

# Limits the centres sent to each task. The cell pair table has at most MAX_CELLS**2 rows.
MAX_CELLS = 512
# Target average cell size as a fraction of a block, so that few cells need splitting.
_CELL_FILL = 0.75
_SAMPLES_PER_CELL = 16
# A cosine within rounding error of the threshold counts as a match.
_TOLERANCE = 1e-14


@dataclass(frozen=True)
class _Block:
    """A cover tree with the surrogate id and row count of each distinct vector, in tree order."""

    tree: CoverTree
    numbers: np.ndarray
    copies: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, numbers=self.numbers, copies=self.copies, **vars(self.tree))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> _Block:
        arrays = dict(np.load(io.BytesIO(data)))
        vector_ids = arrays.pop("numbers")
        row_counts = arrays.pop("copies")
        return cls(CoverTree(**arrays), vector_ids, row_counts)

    def rows_under(self) -> np.ndarray:
        """Return the number of input rows in each node's subtree."""
        offsets = sizes_to_offsets(self.copies)
        return offsets[self.tree.stop] - offsets[self.tree.start]


def _farthest_point_centres(
    points: DataFrame, num_points: int, num_cells: int
) -> np.ndarray:
    """Select cell centres by farthest-point traversal of a bounded sample."""
    sample_size = _SAMPLES_PER_CELL * num_cells
    sample_hash = unit_hash("vector")
    sample = (
        points.where(sample_hash * num_points < 4 * sample_size)
        .orderBy(sample_hash)
        .limit(sample_size)
    )
    candidates = l2_normalise(sample.select("vector").toArrow()["vector"])
    max_cosine = np.full(len(candidates), -np.inf)
    selected = []
    for _ in range(num_cells):
        selected.append(max_cosine.argmin())
        max_cosine = np.maximum(max_cosine, candidates @ candidates[selected[-1]])
    return candidates[selected]


def _assign_cells(points: DataFrame, centres: np.ndarray) -> DataFrame:
    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        cosine = cosines(l2_normalise(vectors), centres)
        fields = [cosine.argmax(axis=1), chord_distance(cosine.max(axis=1))]
        return pa.StructArray.from_arrays(fields, ["cell", "distance"])

    assignment = arrow_udf(
        find_nearest_centre, "struct<cell: bigint, distance: double>"
    )("vector")
    return materialize(
        points.withColumn("place", assignment).select(*points.columns, "place.*")
    )


def _candidate_cell_pairs(
    assigned_points: DataFrame, centres: np.ndarray, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return the ordered cell pairs not pruned by their covering radii, with their block ranges."""
    cell_stats = (
        assigned_points.groupBy("cell").agg(count("*"), F.max("distance")).toArrow()
    )
    cell, size, radius = (column.to_numpy() for column in cell_stats.columns)
    gap = chord_distance(cosines(centres[cell], centres[cell])) - (
        radius[:, None] + radius
    )
    left, right = np.nonzero(
        np.minimum(gap, gap.T) <= chord_distance(min_cosine) + SLACK
    )
    block_counts = -(-size // block_rows)
    first_block = sizes_to_offsets(block_counts)[:-1]
    last_block = np.cumsum(block_counts) - 1
    left_columns = {
        "cell": cell[left],
        "first": first_block[left],
        "blocks": block_counts[left],
    }
    return assigned_points.sparkSession.createDataFrame(
        pa.table(
            {
                **left_columns,
                "first_partner": first_block[right],
                "last_partner": last_block[right],
            }
        )
    )


def _build_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("number")
    tree, order = CoverTree.build(l2_normalise(rows["vector"]))
    block = _Block(
        tree, rows["number"].to_numpy()[order], rows["copies"].to_numpy()[order]
    )
    return rows.select(["cell", "block"])[:1].append_column(
        "tree", pa.array([block.to_bytes()])
    )


def _link_blocks(blocks: list[_Block], min_cosine: float) -> pa.Table:
    """Return each linked vector's link count and union-find root, within one block or across two."""
    left, right = blocks[0], blocks[-1]
    vector_ids = np.concatenate([block.numbers for block in blocks])
    right_offset = len(vector_ids) - len(right.numbers)
    roots = np.arange(len(vector_ids))
    left_rows = left.rows_under()
    right_rows = right.rows_under()
    left_links = np.zeros_like(left_rows)
    right_links = np.zeros_like(right_rows)
    for left_nodes, right_nodes in find_linked_node_pairs(
        left.tree, right.tree, min_cosine
    ):
        np.add.at(left_links, left_nodes, right_rows[right_nodes])
        np.add.at(right_links, right_nodes, left_rows[left_nodes])
        union_sets(
            roots,
            left.tree.start[left_nodes],
            right.tree.start[right_nodes] + right_offset,
        )

    # A self-join sees each link in both directions, so count one side and subtract the self-match.
    sides = [(left.tree, left_links, 0), (right.tree, right_links, right_offset)][
        : len(blocks)
    ]
    links = np.full(len(vector_ids), -1 if left is right else 0)
    for tree, node_links, offset in sides:
        nodes = np.flatnonzero(node_links)
        node_idx, point_idx = ragged_indices(tree.stop[nodes] - tree.start[nodes])
        centres = offset + tree.start[nodes][node_idx]
        np.add.at(links, centres + point_idx, node_links[nodes][node_idx])
        union_sets(roots, centres, centres + point_idx)
    return pa.table(
        {"number": vector_ids, "links": links, "anchor": vector_ids[roots]}
    ).filter(links > 0)


def _find_links(
    points: DataFrame, num_points: int, min_cosine: float, block_rows: int
) -> DataFrame:
    centres = _farthest_point_centres(
        points,
        num_points,
        min(math.ceil(num_points / block_rows / _CELL_FILL), MAX_CELLS),
    )
    assigned_points = _assign_cells(points, centres)
    cell_pairs = _candidate_cell_pairs(assigned_points, centres, min_cosine, block_rows)
    cells = cell_pairs.where(col("first") == col("first_partner"))
    block_id = col("first") + pmod(xxhash64("vector"), "blocks")
    trees = (
        assigned_points.join(broadcast(cells), "cell")
        .select("cell", block_id.alias("block"), "number", "copies", "vector")
        .groupBy("block")
        .applyInArrow(_build_block, "cell bigint, block bigint, tree binary")
    )

    def link_block_pair(pair: pa.Table) -> pa.Table:
        return _link_blocks(
            [_Block.from_bytes(tree.as_py()) for tree in pair["tree"]], min_cosine
        )

    return materialize(
        trees.join(broadcast(cell_pairs), "cell")
        .withColumn("partner", explode(sequence("first_partner", "last_partner")))
        .select(sort_array(array("block", "partner")).alias("pair"), "tree")
        .groupBy("pair")
        .applyInArrow(link_block_pair, "number bigint, links bigint, anchor bigint")
    )


def _find_components(
    points: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct ``vector`` that has a link."""
    num_points = points.count()
    if not num_points:
        return points.select("vector", "copies", "id").toDF(
            "vector", "n_links", "component_id"
        )
    links = _find_links(points.drop("id"), num_points, min_cosine, block_rows)
    link_counts = links.groupBy("number").agg(F.sum("links").alias("n_links"))
    components = connected_components(links.select("number", "anchor")).toDF(
        "number", "group"
    )
    linked_points = materialize(
        points.join(link_counts, "number")
        .join(components, "number", "left")
        .withColumn("group", coalesce("group", "number"))
    )
    min_ids = linked_points.groupBy("group").agg(F.min("id").alias("component_id"))
    return join_lookup(linked_points, min_ids, ["group"]).select(
        "vector", "n_links", "component_id"
    )


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_rows: int = 8_192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs whose double-precision cosine is at least ``min_cosine``.

    Returns each row's id, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has
    that id). Each task holds two blocks of up to roughly ``block_rows`` distinct vectors.

    Rows are left unlinked and kept if the id is null, or if the vector is null, empty, all zeros or
    contains a null or non-finite value. Shorter vectors are zero-padded. Duplicate rows link to
    each other and are all returned. Other columns are ignored.
    """
    vector = col(vector_column).cast("array<double>")
    is_valid = (
        col(id_column).isNotNull()
        & is_finite(vector)
        & exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        col(id_column).alias("id"), when(is_valid, vector).alias("vector")
    )
    points = materialize(
        rows.dropna(subset="vector")
        .groupBy("vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumn("number", monotonically_increasing_id())
    )
    components = _find_components(points, min_cosine - _TOLERANCE, block_rows)
    component_id = coalesce("component_id", "id")
    return join_lookup(rows, components, ["vector"], "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
