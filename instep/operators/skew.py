"""Skew-resistant joins and row expansion.

Aggregations need no skew handling because Spark partially aggregates a hot key's rows before the
shuffle. Joins do: adaptive query execution only splits a skewed partition when both sides come
directly from a shuffle, and here one side is usually an aggregate on the join key, which does not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from instep.operators.sizes import (
    fits_broadcast,
    partition_bytes,
    has_small_inputs,
    shuffle_partitions,
)
from instep.sources.scratch import materialize

# Target rows per salt bucket. A key is considered hot at roughly twice this many rows.
# Defaults to the number of typically sized rows that fit in one shuffle partition.
PIECE_ROWS_SETTING = "spark.instep.skew.pieceRows"
_DEFAULT_ROW_BYTES = 128

# Weight column of a summary table: the number of original rows that each row represents.
ROW_WEIGHT = "_stands_for"

HOT_KEY = "_hot_key"
SALT = "_salt"
_SALT_BUCKETS = "_pieces"
_SAMPLES_PER_SALT_BUCKET = 20
_COPIES_PER_CHUNK = 100_000
_SMALL_COPY_COUNT = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect hot keys by sampling, or return ``None`` if no key needs salting.

    The result contains each key as a struct, with its salt bucket count. It has at most one row
    per shuffle partition, so it is safe to broadcast, and any key cut off by that limit is no
    larger than an average partition. Sampling only affects partitioning, never query results.
    Summary tables are sampled in proportion to ``ROW_WEIGHT``.
    """
    is_summary = ROW_WEIGHT in df.columns
    if not is_summary and has_small_inputs(df):
        return None
    spark = df.sparkSession
    num_partitions = shuffle_partitions(df.sparkSession)
    rows_per_bucket = int(
        spark.conf.get(PIECE_ROWS_SETTING, None)
        or partition_bytes(df) // _DEFAULT_ROW_BYTES + 1
    )
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_bucket)
    if is_summary:
        sample_df = df.select(*keys, ROW_WEIGHT).where(
            rand(0) < col(ROW_WEIGHT) * fraction
        )
        df = sample_df.withColumn(ROW_WEIGHT, greatest(ROW_WEIGHT, lit(1 / fraction)))
    else:
        df = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .withColumn(ROW_WEIGHT, lit(1 / fraction))
        )
    hot_keys = (
        df.groupBy(*keys)
        .agg((F.sum(ROW_WEIGHT) / rows_per_bucket).alias(_SALT_BUCKETS))
        .where(col(_SALT_BUCKETS) >= 2)
        .orderBy(desc(_SALT_BUCKETS))
        .limit(num_partitions)
        .select(
            struct(*keys).alias(HOT_KEY),
            least(col(_SALT_BUCKETS), lit(4 * num_partitions))
            .cast("bigint")
            .alias(_SALT_BUCKETS),
        )
    )
    # Return the keys as a literal so that every stage and task retry sees the same list.
    entries = collect_list(struct(HOT_KEY, _SALT_BUCKETS))
    count, hot_keys_json = hot_keys.agg(F.count("*"), to_json(entries)).first()
    literal = inline(from_json(lit(hot_keys_json), ArrayType(hot_keys.schema)))
    return spark.range(1, numPartitions=1).select(literal) if count else None


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-hot-key rows and materialized hot-key rows."""
    is_hot = struct(*keys) == col(HOT_KEY)
    hot_df = materialize(df.join(broadcast(hot_keys), is_hot, "left_semi"))
    return df.join(broadcast(hot_keys), is_hot, "left_anti"), hot_df


def with_key_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Add per-key aggregates to each row using a window, or a broadcast join for ``hot_keys``."""
    if hot_keys is None:
        key_window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(key_window) for name, expr in aggregates.items()}
        )
    non_hot_df, hot_df = split_hot_keys(materialize(df), keys, hot_keys)
    hot_totals = hot_df.groupBy(struct(*keys).alias(HOT_KEY)).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined_df = hot_df.join(broadcast(hot_totals), struct(*keys) == col(HOT_KEY)).drop(
        HOT_KEY
    )
    return with_key_totals(non_hot_df, keys, aggregates, None).unionByName(joined_df)


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distributes rows, including duplicates, and is stable across task retries.

    The hash depends on a row's values and input partition, but not on row order.
    """
    hashable_columns = [column for column, dtype in df.dtypes if "map<" not in dtype]
    return xxhash64(*hashable_columns, spark_partition_id())


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt hot-key rows in ``skewed_df`` and copy those in ``replicated_df`` to every salt bucket.

    Buckets are numbered from 0. Rows with any other key get a salt of -1.
    """

    def with_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys), struct(*keys) == col(HOT_KEY), "left")
        return joined_df.select(*df.columns, salt_expr.alias(salt_column))

    num_buckets = coalesce(col(_SALT_BUCKETS), lit(1))
    first_salt = when(num_buckets > 1, 0).otherwise(-1).cast("bigint")
    return (
        with_salt(
            skewed_df,
            when(num_buckets > 1, pmod(row_hash(skewed_df), num_buckets)).otherwise(-1),
        ),
        with_salt(
            replicated_df, explode(sequence(first_salt, first_salt + num_buckets - 1))
        ),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Equivalent to ``df.join(lookup_df, keys, how)``. If ``df`` is expensive to compute, pass its
    base table or a summary table as ``like`` to sample that for hot keys instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: unmatched lookup rows would repeat"
        )
    df, lookup_df, join_keys = salt_join_inputs(df, lookup_df, keys, like)
    return df.join(lookup_df, join_keys, how).drop(*join_keys[len(keys) :])


def salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a :func:`salted_join` and its join keys, ending in ``SALT`` if salted.

    An aggregation or window over those keys reuses the join's shuffle.
    """
    sample_source = df if like is None else like
    is_small = has_small_inputs(
        df if ROW_WEIGHT in sample_source.columns else sample_source
    )
    hot_keys = (
        None
        if is_small or fits_broadcast(lookup_df)
        else find_hot_keys(sample_source, keys)
    )
    if hot_keys is None:
        return df, lookup_df, list(keys)
    return *_add_salt(df, lookup_df, keys, hot_keys, SALT), [*keys, SALT]


def flag_matches(
    df: DataFrame, keys_df: DataFrame, flag_column: str, like: DataFrame | None = None
) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows that match ``keys_df`` on all of its columns."""
    lookup_df = keys_df.distinct().withColumn(flag_column, lit(True))
    joined_df = salted_join(df, lookup_df, keys_df.columns, "left", like)
    return joined_df.select(
        *df.columns, col(flag_column).isNotNull().alias(flag_column)
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    like_left: DataFrame | None = None,
    like_right: DataFrame | None = None,
) -> DataFrame:
    """Inner join two possibly skewed DataFrames, salting each side's hot keys independently.

    ``like_left`` and ``like_right`` act as ``like`` in :func:`salted_join`, one for each side.
    """
    left_hot_keys = find_hot_keys(left if like_left is None else like_left, keys)
    right_hot_keys = find_hot_keys(right if like_right is None else like_right, keys)
    salt_columns = []
    if left_hot_keys is not None:
        left, right = _add_salt(left, right, keys, left_hot_keys, "_left_salt")
        salt_columns.append("_left_salt")
    if right_hot_keys is not None:
        right, left = _add_salt(right, left, keys, right_hot_keys, "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def prefilter_by_join_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows of ``df`` with no match in ``other_df``, if this can be done without a shuffle.

    Use before an aggregation or window, which Spark's runtime filters are not pushed through. A
    small batch then costs one scan of a large table instead of a full shuffle.
    """
    keys_df = other_df.select(*keys)
    # Spark estimates the keys' size from their share of the columns, but they may be most of the bytes.
    is_small = fits_broadcast(keys_df) and has_small_inputs(keys_df)
    return df.join(keys_df, list(keys), "left_semi") if is_small else df


def _split_into_chunks(df: DataFrame, count_column: str) -> DataFrame:
    """Emit one row per chunk of copies, with the ``_remaining`` count at the start of the chunk."""
    columns = [column for column in df.columns if column != count_column]
    remaining = sequence(col(count_column), lit(1), lit(-_COPIES_PER_CHUNK))
    return df.where(col(count_column) > 0).select(
        *columns, explode(remaining).alias("_remaining")
    )


def _chunk_size() -> Column:
    return least(col("_remaining"), lit(_COPIES_PER_CHUNK))


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    copy_index = explode(sequence(lit(1), _chunk_size()))
    return chunks.select("*", copy_index.alias("_copy")).drop("_remaining", "_copy")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, distributing large expansions across tasks."""
    chunks = _split_into_chunks(df, count_column)
    # Set the partition count explicitly, since Spark would size partitions by the unexpanded rows.
    partition_key = when(_chunk_size() > _SMALL_COPY_COUNT, row_hash(chunks)).otherwise(
        spark_partition_id()
    )
    return _explode_chunks(
        chunks.withColumn("_task", partition_key)
        .repartition(shuffle_partitions(df.sparkSession), "_task")
        .drop("_task")
    )


def repeat_rows_in_order(df: DataFrame, count_column: str) -> DataFrame:
    """Like :func:`repeat_rows`, but preserve row order. Each task holds one chunk at a time."""
    return _explode_chunks(_split_into_chunks(df, count_column))
