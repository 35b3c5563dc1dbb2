"""Incremental upserts into a snapshot table that holds the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from instep.functions.dates import local_timestamp_literal
from instep.operators.versions import get_latest_versions
from instep.sources.snapshots import Snapshot, SnapshotTable


def split_by_time(
    df: DataFrame, column: str, bounds: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into half-open time ranges at ``bounds``. Null timestamps go in the last one."""
    ts = col(column)
    cutoffs = [local_timestamp_literal(bound) for bound in bounds]
    middle_dfs = [
        df.where((ts >= start) & (ts < end)) for start, end in pairwise(cutoffs)
    ]
    return [
        df.where(ts < cutoffs[0]),
        *middle_dfs,
        df.where(ts.isNull() | (ts >= cutoffs[-1])),
    ]


def merge_load(
    table: SnapshotTable,
    load_df: DataFrame,
    load_no: int,
    keys: Sequence[str],
    version_col: str,
) -> Snapshot:
    """Upsert the latest version of each key, ignoring it unless it is newer than any stored row.

    Each stored row tracks the last load that contained its key (``load_no``) and the ``outcome``.
    Load numbers must increase; a load that has already been merged is skipped.
    """
    head = table.head()
    if head.version and load_no <= head.notes["load_no"]:
        return head

    source = get_latest_versions(load_df, keys, version_col).select(
        *keys, struct(*load_df.columns).alias("new")
    )
    empty_target = load_df.limit(0).withColumns({"load_no": lit(0), "outcome": lit("")})
    target = head.read_or(empty_target).select(
        *keys, struct(*load_df.columns).alias("old"), "load_no", "outcome"
    )
    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), col("outcome"))
        .when(old.isNull(), "inserted")
        .when(new[version_col] > old[version_col], "updated")
        .otherwise("ignored")
    )
    merged = target.join(source, list(keys), "full").select(
        when(old.isNull() | (new[version_col] > old[version_col]), new)
        .otherwise(old)
        .alias("row"),
        when(new.isNull(), col("load_no")).otherwise(load_no).alias("load_no"),
        outcome.alias("outcome"),
    )
    return head.replace(merged.select("row.*", "load_no", "outcome")).publish(
        load_no=load_no
    )


def load_totals(snapshot: Snapshot, *metrics: Column) -> DataFrame:
    """Summarize the snapshot's load in one row: outcome counts, table row count and ``metrics``."""
    load_no = snapshot.notes["load_no"]
    outcome_counts = [
        count_if((col("load_no") == load_no) & (col("outcome") == outcome)).alias(
            outcome
        )
        for outcome in ("inserted", "updated", "ignored")
    ]
    return snapshot.read().agg(
        lit(load_no).alias("load_no"),
        *outcome_counts,
        count("*").alias("table_rows"),
        *metrics,
    )
