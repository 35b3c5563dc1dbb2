"""Version selection and deduplication.

These operators use aggregations rather than ranking windows. Partial aggregation reduces each
task's rows to one per key before the shuffle, so keys with many versions do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from instep.operators.skew import salted_join


def filter_current_rows(df: DataFrame, change_column: str = "change_ind") -> DataFrame:
    """Return history table rows with a null change indicator. A key may have none or several."""
    return df.where(col(change_column).isNull())


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_column: str, ties: bool = False
) -> DataFrame:
    """Return the row with the highest version for each key, adding a ``versions`` count.

    Rows with a null key or version are dropped. Set ``ties`` unless key and version uniquely
    identify a row; this keeps all rows with the highest version, at the cost of a join.
    """
    df = df.dropna(subset=[*keys, version_column])
    version_aggs = [
        F.max(version_column).alias(version_column),
        count("*").alias("versions"),
    ]
    if ties:
        latest_df = salted_join(
            df, df.groupBy(*keys).agg(*version_aggs), [*keys, version_column]
        )
    else:
        value_aggs = [
            max_by(c, version_column).alias(c)
            for c in df.columns
            if c not in (*keys, version_column)
        ]
        latest_df = df.groupBy(*keys).agg(*version_aggs, *value_aggs)
    return latest_df.select(*df.columns, "versions")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by`` (ascending, nulls last), adding a ``copies`` count.

    Null keys are grouped like any other value. The remaining columns break ties, so the result
    does not depend on input partitioning.
    """
    tiebreakers = [column for column in df.columns if column not in (*keys, *order_by)]
    sort_fields = [
        field
        for column in order_by
        for field in (col(column).isNull().alias(f"_no_{column}"), col(column))
    ]
    grouped_df = df.groupBy(*keys).agg(
        F.min(struct(*sort_fields, *tiebreakers)).alias("_first"),
        count("*").alias("copies"),
    )
    columns = [col(c) if c in keys else col("_first")[c].alias(c) for c in df.columns]
    return grouped_df.select(*columns, "copies")


def rejoin_versions(
    groups: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``groups`` to every version of its keys in ``source``, keeping the columns of both."""
    return salted_join(source, groups, keys)
