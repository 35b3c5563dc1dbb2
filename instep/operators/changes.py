"""Keyed deletes and insert-only merges on a table that may contain duplicate rows.

Keys follow SQL null semantics: a key with any null column never matches. Rows with such a key
are never deleted, and inserts with such a key always add a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, max_by, struct

from instep.functions.text import audit_user
from instep.operators.bloom import split_by_bloom_filter
from instep.operators.checks import DELETE, INSERT
from instep.operators.ordering import with_previous
from instep.operators.sizes import has_small_inputs
from instep.operators.skew import flag_matches, prefilter_by_join_keys, salted_join
from instep.operators.versions import deduplicate_by_key


def add_audit_columns(df: DataFrame, timestamp: Column, *users: Column) -> DataFrame:
    """Set ``activity_ts`` and ``user_id`` on new rows, using the first available of ``users``."""
    return df.withColumns({"user_id": audit_user(*users), "activity_ts": timestamp})


def _has_null(keys: Sequence[str]) -> Column:
    return reduce(or_, (col(key).isNull() for key in keys))


def _prefilter_target(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows to join with ``source`` and rows that can skip the shuffle."""
    if has_small_inputs(source) or has_small_inputs(target):
        return target, target.limit(0)
    return split_by_bloom_filter(target, source, keys)


def _count_existing_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count target rows per key as ``copies``, covering at least the keys also in ``source``."""
    return (
        prefilter_by_join_keys(target, source, keys)
        .groupBy(*keys)
        .agg(count("*").alias("copies"))
    )


def delete_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Delete all target rows whose key appears in ``source``.

    Returns the remaining rows, and one row per deleted key with its row count in ``copies``.
    """
    delete_keys_df = source.select(*keys).dropna().distinct()
    candidates_df, unmatched_df = _prefilter_target(target, source, keys)
    remaining_df = (
        salted_join(candidates_df, delete_keys_df, keys, "left_anti")
        .select(*target.columns)
        .union(unmatched_df)
    )
    return remaining_df, _count_existing_keys(candidates_df, delete_keys_df, keys).join(
        delete_keys_df, list(keys), "left_semi"
    )


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Insert the first ``source`` row by ``order_by`` for each new key, without updating any rows.

    Returns the merged table and the inserted rows, which retain any extra ``source`` columns.
    """
    deduped_df = deduplicate_by_key(source.where(~_has_null(keys)), keys, order_by)
    new_df = deduped_df.join(
        _count_existing_keys(target, source, keys), list(keys), "left_anti"
    )
    inserted_df = new_df.select(*source.columns).unionByName(
        source.where(_has_null(keys))
    )
    return target.unionByName(inserted_df.select(*target.columns)), inserted_df


def effective_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop the inserts and deletes that would be no-ops if applied sequentially by ``order_by``.

    No replay is needed. A key is always present after an insert and absent after a delete, so a
    change takes effect exactly when it reverses the key's previous change or, for the first
    change, the key's state in ``target``.
    """
    is_insert = col("action") == INSERT
    keyed_df = changes.where(~_has_null(keys))
    candidates_df, _ = _prefilter_target(target, keyed_df, keys)
    existing_keys_df = prefilter_by_join_keys(candidates_df, keyed_df, keys).select(
        *keys
    )
    lagged_df = with_previous(keyed_df, keys, order_by, ["action"])
    was_present = coalesce(col("previous.action") == INSERT, col("_stored"))
    return (
        flag_matches(lagged_df, existing_keys_df, "_stored", like=keyed_df)
        .where(is_insert != was_present)
        .select(*changes.columns)
        .unionByName(changes.where(_has_null(keys) & is_insert))
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``changes``, which must be the output of :func:`effective_changes`, to ``target``."""
    remaining_df, _ = delete_matching(
        target, changes.where(col("action") == DELETE), keys
    )
    latest_df = (
        changes.where(~_has_null(keys))
        .groupBy(*keys)
        .agg(
            max_by(struct("action", *target.columns), struct(*order_by)).alias("_last")
        )
        .select("_last.*")
    )
    return remaining_df.unionByName(
        latest_df.where(col("action") == INSERT).select(*target.columns)
    ).unionByName(changes.where(_has_null(keys)).select(*target.columns))
