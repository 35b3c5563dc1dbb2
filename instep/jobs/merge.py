"""Merge duplicate person records into a single surviving record per student.

When a comment and its withdrawal belong to different records, the sync sees one orphaned comment
and one missing comment, so it deletes and reinserts. Merging first gives them the same person ID.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from instep.analysis.identities import (
    clusters_of,
    reviewed_pairs,
    shared_id_links,
    with_intake,
)
from instep.operators.ordering import number_within
from instep.operators.skew import flag_matches, salted_join
from instep.session import run_concurrently
from instep.sources.files import generate_unique_name
from instep.sources.schemas import (
    COMMENTS,
    DUPLICATE_REVIEWS,
    IDENTITIES,
    LEVELS,
    PERSON_TERM_KEY,
    TIMED_WITHDRAWALS,
)
from instep.sources.scratch import materialize, scratch_scope, write_parquet
from instep.sources.snapshots import Snapshot, SnapshotTable
from instep.sources.tables import Tables, table_path

_FORMER_TERM = ("former_person_id", "term_code")


@dataclass(frozen=True)
class MergedRecords:
    """The published result of a merge. Its ``folder`` can be used as the input to a sync."""

    snapshot: Snapshot

    @property
    def folder(self) -> str:
        return self.snapshot.notes["tables"]

    @property
    def survivors(self) -> DataFrame:
        """The mapping from each ``person_id`` that has a duplicate to its ``survivor_id``."""
        return self.snapshot.read()

    def read(self, name: str) -> DataFrame:
        """Read a merged table. Each row keeps its original ID in ``former_person_id``."""
        return self.snapshot.table.spark.read.parquet(table_path(self.folder, name))


def find_survivors(identities: DataFrame, reviews: DataFrame) -> DataFrame:
    """Map each linked person to the smallest ID in their connected component.

    Records are linked by shared public IDs and by matches confirmed in manual review.
    """
    confirmed_pairs = reviewed_pairs(reviews).where("same").drop("same")
    clusters = clusters_of(shared_id_links(identities).union(confirmed_pairs))
    return clusters.select("person_id", col("cluster_id").alias("survivor_id"))


def reassign_to_survivors(df: DataFrame, survivors: DataFrame) -> DataFrame:
    """Remap ``person_id`` to its survivor ID, keeping the original in ``former_person_id``."""
    joined = salted_join(df, survivors, ["person_id"], "left")
    remapped = joined.withColumn("former_person_id", col("person_id"))
    remapped = remapped.withColumn("person_id", coalesce("survivor_id", "person_id"))
    return remapped.select(*df.columns, "former_person_id")


def _renumber_versions(withdrawals: DataFrame, histories: DataFrame) -> DataFrame:
    """Renumber versions from 1 for person-terms with withdrawals from multiple merged records.

    Version order is preserved within each record. The record with the most recent activity is
    numbered last, so its latest version becomes the effective one.
    """
    conflict_counts = (
        histories.groupBy(*PERSON_TERM_KEY).count().where(col("count") > 1)
    )
    conflicts = salted_join(histories, conflict_counts, PERSON_TERM_KEY).drop(
        "person_id"
    )
    rows = withdrawals.withColumn("former_seq_no", col("seq_no"))
    flagged = salted_join(rows, materialize(conflicts), _FORMER_TERM, "left")
    order_by = ["_entered", "former_person_id", "former_seq_no"]
    numbered = number_within(
        materialize(flagged.dropna(subset="count")), PERSON_TERM_KEY, order_by
    )
    return (
        flagged.where(col("count").isNull())
        .select(*rows.columns)
        .unionByName(
            numbered.withColumn("seq_no", col("position")).select(*rows.columns)
        )
    )


def _flag_cross_record_comments(comments: DataFrame, histories: DataFrame) -> DataFrame:
    """Flag the comments whose term has a withdrawal only under another of the student's records."""
    flagged = flag_matches(comments, histories.select(*PERSON_TERM_KEY), "_any")
    flagged = flag_matches(
        flagged, histories.select(*_FORMER_TERM), "_own", like=comments
    )
    return flagged.select(
        *comments.columns, (col("_any") & ~col("_own")).alias("reunited")
    )


def merge_persons(tables: Tables, folder: str) -> MergedRecords:
    """Merge the student and intake tables and publish them in ``folder``, preserving every row.

    The four tables are staged in a new directory. They are published atomically with the survivor
    mapping, whose snapshot metadata points to that directory.
    """
    spark = tables.spark
    head = SnapshotTable(spark, posixpath.join(folder, "survivors")).head()
    out_dir = posixpath.join(folder, generate_unique_name("tables"))
    inputs = {
        schema.name: with_intake(tables, schema)
        for schema in (IDENTITIES, LEVELS, COMMENTS)
    }
    inputs[TIMED_WITHDRAWALS.name] = tables.read(TIMED_WITHDRAWALS)
    with scratch_scope(spark):
        staged = head.replace(
            find_survivors(inputs[IDENTITIES.name], tables.read(DUPLICATE_REVIEWS))
        )
        survivors = staged.read()
        merged = {
            name: reassign_to_survivors(df, survivors) for name, df in inputs.items()
        }
        histories = materialize(
            salted_join(inputs[TIMED_WITHDRAWALS.name], survivors, ["person_id"])
            .groupBy("survivor_id", *PERSON_TERM_KEY)
            .agg(F.max("activity_ts"))
            .toDF("person_id", *_FORMER_TERM, "_entered")
        )
        merged[TIMED_WITHDRAWALS.name] = _renumber_versions(
            merged[TIMED_WITHDRAWALS.name], histories
        )
        merged[COMMENTS.name] = _flag_cross_record_comments(
            merged[COMMENTS.name], histories
        )
        writes = [
            partial(write_parquet, merged[name], table_path(out_dir, name))
            for name in merged
        ]
        run_concurrently(spark, *writes)
    return MergedRecords(staged.publish(tables=out_dir))
