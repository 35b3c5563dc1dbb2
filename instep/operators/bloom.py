"""A blocked Bloom filter stored as a DataFrame, so it can exceed the memory of a single machine.

Each row hashes to one block of four 64-bit words and sets two bits per word. The filter is built
by aggregating on block and probed by joining on block; hashing distributes both evenly. See
Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", WEA 2007.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from instep.operators.sizes import broadcast_limit
from instep.sources.scratch import materialize

# About 25 bits per row, for a false positive rate of roughly 1 in 5,000.
ROWS_PER_BLOCK = 10

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BLOCK_BYTES = 8 * (1 + len(_WORDS))


def required_blocks(num_rows: int) -> int:
    """Return the number of blocks needed for up to ``num_rows`` distinct rows."""
    return num_rows // ROWS_PER_BLOCK + 1


def _with_hashes(
    df: DataFrame, columns: Sequence[str], num_blocks: int, block_col: str = "block"
) -> DataFrame:
    # Spark's hash skips nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    hash_inputs = [*columns, *(col(column).isNull() for column in columns)]
    return df.withColumns(
        {
            block_col: pmod(xxhash64(*hash_inputs), lit(num_blocks)),
            "_bits": xxhash64(lit("bits"), *hash_inputs),
        }
    )


def _mask(word_index: int) -> Column:
    """Return the row's bitmask for a word: two bits, each selected by six bits of the hash."""

    def bit_mask(offset: int) -> Column:
        position = shiftrightunsigned("_bits", offset).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    return bit_mask(12 * word_index).bitwiseOR(bit_mask(12 * word_index + 6))


def _might_contain() -> Column:
    word_matches = [
        col(word_col).bitwiseAND(_mask(index)).eqNullSafe(_mask(index))
        for index, word_col in enumerate(_WORDS)
    ]
    return reduce(and_, word_matches)


def build_filter(df: DataFrame, columns: Sequence[str], num_blocks: int) -> DataFrame:
    """Build a Bloom filter over ``columns`` as a DataFrame of at most ``num_blocks`` rows."""
    word_aggs = [
        bit_or(_mask(index)).alias(word_col) for index, word_col in enumerate(_WORDS)
    ]
    return _with_hashes(df, columns, num_blocks).groupBy("block").agg(*word_aggs)


def filter_definitely_absent(
    df: DataFrame, columns: Sequence[str], bloom_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Return the rows of ``df`` that the Bloom filter proves are absent from its source table."""
    probed_df = _with_hashes(df, columns, num_blocks).join(bloom_df, "block", "left")
    return probed_df.where(~_might_contain()).select(*df.columns)


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other`` and rows that cannot, without shuffling it.

    The filter is sized to fit Spark's broadcast threshold; saturating it only adds false positives.
    If equal keys could hash differently (collations or mismatched types), all rows are candidates.
    """
    num_blocks = broadcast_limit(df) // _BLOCK_BYTES
    key_dtypes = df.select(*keys).dtypes
    is_collated = any("collate" in dtype for _, dtype in key_dtypes)
    if num_blocks < 1 or is_collated or key_dtypes != other.select(*keys).dtypes:
        return df, df.limit(0)
    bloom_df = materialize(build_filter(other, keys, num_blocks)).withColumnRenamed(
        "block", "_block"
    )
    probed_df = _with_hashes(df, keys, num_blocks, "_block").join(
        broadcast(bloom_df), "_block", "left"
    )
    candidates_df = probed_df.where(_might_contain())
    unmatched_df = probed_df.where(~_might_contain())
    return candidates_df.select(*df.columns), unmatched_df.select(*df.columns)
