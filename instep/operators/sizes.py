"""Access Spark's size estimates, which PySpark prints in ``explain("cost")`` but does not expose.

Reading them triggers no Spark job. Operators use them only to choose between equivalent plans.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Target on-disk input bytes per task. A narrow row takes a few bytes in a file or shuffle but
# tens of times more in a sort or hash table, so Spark's default partition sizes are too large.
TASK_BYTES_SETTING = "spark.instep.taskBytes"
_TASK_BYTES = 16 << 20

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_sizing_lock = Lock()


def broadcast_limit(df: DataFrame) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _setting_bytes(spark: SparkSession, key: str) -> int:
    size = spark.conf.get(key)
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def partition_bytes(df: DataFrame) -> int:
    """Return the advisory shuffle partition size in bytes."""
    return _setting_bytes(df.sparkSession, _PARTITION_BYTES)


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts ``df`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= broadcast_limit(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` fits within the auto-broadcast threshold."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    threshold = broadcast_limit(df)
    return all(
        _estimated_bytes(leaves.apply(i)) <= threshold for i in range(leaves.size())
    )


def stored_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the source tables of ``df``, skipping unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (_estimated_bytes(leaves.apply(i)) for i in range(leaves.size()))
    return sum(size for size in sizes if size < default_size)


def _partitions_setting(spark: SparkSession) -> str:
    """Return the partition count config key; ``initialPartitionNum`` requires AQE coalescing."""
    can_coalesce = all(
        spark.conf.get(key).strip().lower() == "true" for key in _COALESCE_SETTINGS
    )
    return _INITIAL_PARTITIONS if can_coalesce else _PARTITIONS


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones.

    With coalescing enabled, ``initialPartitionNum`` overrides ``spark.sql.shuffle.partitions``,
    even if it is lower.
    """
    return int(
        spark.conf.get(_partitions_setting(spark), None) or spark.conf.get(_PARTITIONS)
    )


def bytes_per_task(spark: SparkSession) -> int:
    """Return the target on-disk input size per task, in bytes."""
    return int(spark.conf.get(TASK_BYTES_SETTING, None) or _TASK_BYTES)


def size_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Scale the session's task count with the input size to limit per-task memory use.

    Existing partition size settings are kept only if they are smaller, since AQE would otherwise
    coalesce the added partitions. The partition count is never reduced.
    """
    task_bytes = bytes_per_task(spark)
    if input_bytes <= task_bytes:
        return
    target_sizes = {_SPLIT_BYTES: task_bytes, _PARTITION_BYTES: task_bytes // 2}
    with _sizing_lock:
        for key, size in target_sizes.items():
            if spark.conf.get(key, None) is None or _setting_bytes(spark, key) > size:
                spark.conf.set(key, str(size))
        if (num_tasks := input_bytes // task_bytes + 1) > shuffle_partitions(spark):
            spark.conf.set(_partitions_setting(spark), str(num_tasks))
