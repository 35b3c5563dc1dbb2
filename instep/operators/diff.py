"""Null-safe diffs between two tables with the same columns.

The tables are unioned and aggregated instead of joined. This takes one shuffle, finds differences
in both directions at once, and combines duplicate rows map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from instep.operators.skew import salted_join


def compare_row_counts(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return each distinct row from either table with its occurrence count on each side."""
    combined_df = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    return combined_df.groupBy(*left.columns).agg(
        count_if("_is_left").alias(left_count_col),
        count_if(~col("_is_left")).alias(right_count_col),
    )


def _subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    counts_df = compare_row_counts(left, right, "_left", "_right")
    return counts_df.where(col("_right") == 0).select(*left.columns)


def stale_rows(observed: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the distinct rows in ``observed`` that are not in ``expected``."""
    return _subtract(observed, expected)


def missing_rows(expected: DataFrame, observed: DataFrame) -> DataFrame:
    """Return the distinct rows in ``expected`` that are not in ``observed``."""
    return _subtract(expected, observed)


def table_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose ``copies_before`` and ``copies_after`` differ; empty for equal tables."""
    counts_df = compare_row_counts(before, after, "copies_before", "copies_after")
    return counts_df.where(col("copies_before") != col("copies_after"))


def expand_to_group(
    observed: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    payload_col: str = "payload",
) -> DataFrame:
    """Return all ``observed`` rows in groups that contain at least one unexpected payload.

    ``expected`` must have at most one payload per group. Adds a row-level ``is_stale`` flag and
    ``stale_payloads``, the group's count of distinct stale payloads. The join does not fan out.
    """
    is_expected = col("_expected") > 0
    stale_groups_df = (
        compare_row_counts(
            expected.select(*keys, payload_col),
            observed.select(*keys, payload_col),
            "_expected",
            "_observed",
        )
        .groupBy(*keys)
        .agg(
            count_if(~is_expected).alias("stale_payloads"),
            bool_or(is_expected).alias("_has_source"),
            F.max(when(is_expected, col(payload_col))).alias("_due"),
        )
        .where(col("stale_payloads") > 0)
    )
    is_stale = ~(col("_has_source") & col(payload_col).eqNullSafe(col("_due")))
    return salted_join(observed, stale_groups_df, keys).select(
        *observed.columns, is_stale.alias("is_stale"), "stale_payloads"
    )
