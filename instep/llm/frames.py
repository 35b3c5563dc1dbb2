"""DataFrame helpers that the operators share. They use built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from instep.operators.skew import salted_join
from instep.sources.scratch import materialize

MAX_BROADCAST_IDS = 1_000_000


def unit_hash(*columns: Column | str) -> Column:
    """A repeatable number strictly between 0 and 1, spread evenly over the values."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """The distinct rows whose hashed ``key`` falls in the share that makes ``size`` rows."""
    return df.where(unit_hash(key) * df.count() < size).distinct()


def alias_input_columns(df: DataFrame, **working: Column) -> DataFrame:
    """Add working columns and number the table's own, so that no name of theirs can clash."""
    own = [f"_own_{place}" for place in range(len(df.columns))]
    return df.select("*", *working.values()).toDF(*own, *working)


def restore_input_columns(df: DataFrame, original: DataFrame, *added: str) -> DataFrame:
    """Undo :func:`set_aside`. The ``added`` columns stay, in place of any of the same name."""
    own = [
        col(f"_own_{place}").alias(name)
        for place, name in enumerate(original.columns)
        if name.lower() not in added
    ]
    return df.select(*own, *added)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, in which a key may be hot, to a derived table with few rows per key.

    The table is stored first, so that its true size decides between a broadcast and a salted join.
    """
    return salted_join(rows, materialize(table), keys, how)


def with_join_hint(ids: DataFrame) -> DataFrame:
    """Prepare a stored table of ids for a join with wide rows, which are costly to move.

    Up to ``MAX_BROADCAST_IDS`` rows are broadcast. More take a shuffled hash join, which at least
    spares sorting the wide side.
    """
    return ids.hint("broadcast" if ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash")
