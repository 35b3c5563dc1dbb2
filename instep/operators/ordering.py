"""Row numbering, forward fill and lag without sending a whole table or hot key to one task.

A window function processes each group in a single task. These operators instead range-partition
the data, process each partition, and propagate a small summary of it to subsequent partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from instep.operators.skew import find_hot_keys, row_hash, salted_join, split_hot_keys
from instep.sources.scratch import materialize

Order = Sequence[Column | str]

_RANGE = "_range"
_SERIAL = "_serial"


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition ``df``, adding a partition ID and consecutive row IDs within each partition.

    Range boundaries are sampled, so the result is materialized to ensure that downstream steps
    and retried tasks see the same partitions.
    """
    partitioned_df = (
        df.withColumn("_tie", row_hash(df))
        .repartitionByRange(*order_by, "_tie")
        .sortWithinPartitions(*order_by)
    )
    return materialize(
        partitioned_df.select(
            *df.columns,
            spark_partition_id().alias(_RANGE),
            monotonically_increasing_id().alias(_SERIAL),
        )
    )


def number_ranges(
    df: DataFrame, range_cols: Sequence[str], row_id_col: str, output_col: str
) -> DataFrame:
    """Convert row IDs that are consecutive within each range to global 1-based row numbers.

    ``range_cols`` must identify the output of one task, such as a partition or a file split. Only
    one row per range is collected to the driver.
    """
    stats_df = df.groupBy(*range_cols).agg(
        F.min(row_id_col).alias("_first"), count("*").alias("_size")
    )
    sorted_stats = stats_df.toArrow().sort_by(
        [(column, "ascending") for column in range_cols]
    )
    start_offsets = list(accumulate(sorted_stats["_size"].to_pylist(), initial=1))[:-1]
    offsets_df = df.sparkSession.createDataFrame(
        sorted_stats.append_column("_start", pa.array(start_offsets, pa.int64()))
    )
    position = col("_start") + (col(row_id_col) - col("_first"))
    data_cols = [
        column for column in df.columns if column not in (*range_cols, row_id_col)
    ]
    return df.join(broadcast(offsets_df), list(range_cols)).select(
        position.alias(output_col), *data_cols
    )


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Assign unique, consecutive row numbers starting at 1, ordered by ``order_by``."""
    return number_ranges(_range_partition(df, order_by), [_RANGE], _SERIAL, output_col)


def number_within(df: DataFrame, strata: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based ``position`` within each stratum by ``order_by``, and ``stratum_size``."""
    numbered_df = number_rows(df, [*strata, *order_by], "_number")
    numbered_df = numbered_df.withColumn("_stratum", struct(*strata))
    stats_df = numbered_df.groupBy("_stratum").agg(
        F.min("_number").alias("_first"), count("*").alias("stratum_size")
    )
    # Materialize for an accurate size estimate, so a small result is broadcast to avoid a shuffle.
    stats_df = materialize(stats_df)
    position = (col("_number") - col("_first") + 1).alias("position")
    return salted_join(numbered_df, stats_df, ["_stratum"]).select(
        *df.columns, position, "stratum_size"
    )


def systematic_sample(
    df: DataFrame, strata: Sequence[str], order_by: Order, step: int
) -> DataFrame:
    """Sample every ``step``-th row of :func:`number_within`, starting at each stratum's first."""
    return number_within(df, strata, order_by).where((col("position") - 1) % step == 0)


def _last_non_null_before(value: Column, by: Sequence[str], order_by: Order) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(window)


def forward_fill(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    value: Column,
    output_col: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` among the preceding rows in each group.

    Groups in ``hot_keys``, as returned by :func:`find_hot_keys`, are range-partitioned.
    All other groups use a regular window function.
    """
    if hot_keys is None:
        return df.withColumn(output_col, _last_non_null_before(value, by, order_by))
    regular_df, hot_df = split_hot_keys(df, by, hot_keys)
    return forward_fill(regular_df, by, order_by, value, output_col, None).unionByName(
        forward_fill_over_ranges(hot_df, by, order_by, value, output_col)
    )


def forward_fill_over_ranges(
    df: DataFrame, by: Sequence[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Run a range-partitioned :func:`forward_fill` on a DataFrame with only a few hot keys."""
    partitioned_df = _range_partition(df, [*by, *order_by])

    # Groups are contiguous in sort order, so this has fewer rows than partitions plus hot keys.
    boundary_values_df = (
        partitioned_df.groupBy(*by, _RANGE)
        .agg(max_by(value, when(value.isNotNull(), col(_SERIAL))).alias("_last"))
        .select(
            struct(*by, _RANGE).alias("_piece"),
            _last_non_null_before(col("_last"), by, [_RANGE]).alias("_inherited"),
        )
    )
    return (
        partitioned_df.withColumn(
            "_nearby", _last_non_null_before(value, [*by, _RANGE], [_SERIAL])
        )
        .join(broadcast(boundary_values_df), struct(*by, _RANGE) == col("_piece"))
        .select(*df.columns, coalesce("_nearby", "_inherited").alias(output_col))
    )


def with_previous(
    df: DataFrame, by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``columns``, null on a group's first row."""
    return forward_fill(
        df, by, order_by, struct(*columns), "previous", find_hot_keys(df, by)
    )
