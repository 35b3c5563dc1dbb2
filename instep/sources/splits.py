"""Limit scan task size regardless of the input file layout.

Spark cannot split a Parquet row group, and a typical 128 MB group holds tens of millions of
narrow rows. The task that reads it also aggregates or sorts all of them before a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from instep.operators.sizes import bytes_per_task, stored_bytes
from instep.session import run_concurrently
from instep.sources.scratch import materialize_with_max_file_rows

_TYPICAL_STORED_ROW_BYTES = 16

# Spark's file open cost is 4 MiB, so a split of the default size holds up to four files.
_FILES_PER_TASK = 4


def _get_max_rows_per_task(df: DataFrame) -> int:
    """Return the largest partition's row count. Reads no columns, so Parquet footers suffice."""
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_counts.agg(F.max("count")).first()[0] or 0


def rebalance_input_splits(
    filtered_dfs: Sequence[DataFrame], source_dfs: Sequence[DataFrame]
) -> list[DataFrame]:
    """Split oversized scans in ``filtered_dfs``, which correspond by position to ``source_dfs``.

    If a source scan task would read over twice the target row count, the filtered rows are copied
    to small scratch files. The copy streams rows, with no shuffle, sort or hash table.
    """
    spark = source_dfs[0].sparkSession
    target_task_bytes = bytes_per_task(spark)
    if sum(map(stored_bytes, source_dfs)) <= target_task_bytes:
        return list(filtered_dfs)
    target_task_rows = max(
        target_task_bytes // _TYPICAL_STORED_ROW_BYTES, _FILES_PER_TASK
    )

    def split_if_oversized(filtered_df: DataFrame, source_df: DataFrame) -> DataFrame:
        if _get_max_rows_per_task(source_df) <= 2 * target_task_rows:
            return filtered_df
        return materialize_with_max_file_rows(
            filtered_df, target_task_rows // _FILES_PER_TASK
        )

    pairs = zip(filtered_dfs, source_dfs, strict=True)
    return run_concurrently(
        spark, *(partial(split_if_oversized, *pair) for pair in pairs)
    )
