"""As-of lookups on effective-dated tables. Times can be any orderable type, including strings.

Both sides are unioned into one timeline per key, so the cost scales with the sum of their row
counts rather than the product, as it would in an inequality join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    collect_list,
    count,
    desc,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

from instep.operators.ordering import forward_fill, forward_fill_over_ranges
from instep.operators.skew import (
    find_hot_keys,
    many_to_many_join,
    prefilter_by_join_keys,
    split_hot_keys,
)
from instep.sources.scratch import materialize

_TIME = "_time"
_IS_MARKER = "_is_mark"


def _build_timeline(
    df: DataFrame,
    time_col: str,
    markers_df: DataFrame,
    marker_time_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Union ``df`` with the keys and times of ``markers_df``, using a shared time column."""
    return df.withColumns({_TIME: col(time_col), _IS_MARKER: lit(False)}).unionByName(
        markers_df.select(
            *by, col(marker_time_col).alias(_TIME), lit(True).alias(_IS_MARKER)
        ),
        allowMissingColumns=True,
    )


def _markers_first_order() -> list[Column]:
    return [asc_nulls_first(_TIME), desc(_IS_MARKER)]


def _join_regular_keys(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    how: str,
) -> DataFrame:
    """As-of join by forward-filling arrays of tied right rows. Assumes there are no hot keys."""
    right_values = struct(*(column for column in right.columns if column not in by))
    markers_df = right.groupBy(*by, col(right_on).alias(_TIME)).agg(
        lit(True).alias(_IS_MARKER), collect_list(right_values).alias("_ties")
    )
    tagged_left_df = left.withColumns({_TIME: col(left_on), _IS_MARKER: lit(False)})
    timeline_df = tagged_left_df.unionByName(markers_df, allowMissingColumns=True)
    return (
        forward_fill(
            timeline_df, by, _markers_first_order(), col("_ties"), "_in_force", None
        )
        .where(~col(_IS_MARKER))
        .select(
            *left.columns, (inline if how == "inner" else inline_outer)("_in_force")
        )
    )


def _join_hot_keys(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    how: str,
) -> DataFrame:
    """Forward-fill only the times over range partitions, then join tied rows many-to-many."""
    timeline_df = _build_timeline(left, left_on, right, right_on, by)
    marker_time = when(col(_IS_MARKER), col(_TIME))
    filled_df = materialize(
        forward_fill_over_ranges(
            timeline_df, by, _markers_first_order(), marker_time, right_on
        )
        .where(~col(_IS_MARKER))
        .select(*left.columns, right_on)
    )
    joined_df = many_to_many_join(
        filled_df.dropna(subset=[right_on]), right, [*by, right_on]
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        filled_df.where(col(right_on).isNull()), allowMissingColumns=True
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    how: str = "inner",
    count_as: str | None = None,
) -> DataFrame:
    """Join each left row to the same-key right rows with the greatest ``right_on <= left_on``.

    All ties are kept. Duplicate input rows produce duplicate output rows; if ``count_as`` is set,
    ``right`` is deduplicated and its row counts are returned in that column. Null keys and times
    never match, and ``how="left"`` keeps unmatched left rows. Only the ``by`` columns may appear
    on both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"an as-of join is 'inner' or 'left', not {how!r}")
    right_value_cols = [column for column in right.columns if column not in by]
    if shared_cols := set(right_value_cols) & set(left.columns):
        raise ValueError(f"both sides have the columns {sorted(shared_cols)}")

    def maybe_count_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*df.columns).agg(count("*").alias(count_as)) if count_as else df
        )

    right = prefilter_by_join_keys(right.dropna(subset=[*by, right_on]), left, by)
    hot_keys = find_hot_keys(left.select(*by).union(right.select(*by)), by)
    if hot_keys is None:
        return _join_regular_keys(
            left, maybe_count_duplicates(right), by, left_on, right_on, how
        )
    (left, hot_left), (right, hot_right) = split_hot_keys(
        left, by, hot_keys
    ), split_hot_keys(right, by, hot_keys)
    return _join_regular_keys(
        left, maybe_count_duplicates(right), by, left_on, right_on, how
    ).unionByName(
        _join_hot_keys(
            hot_left, maybe_count_duplicates(hot_right), by, left_on, right_on, how
        )
    )


def validity_intervals(
    df: DataFrame, by: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``end_col``: the next greater ``start_col`` for the key, or null for current rows.

    Rows with the same start share an interval. Rows with a null key or start are dropped.
    """
    df = df.dropna(subset=[*by, start_col])
    marker_time = when(col(_IS_MARKER), col(_TIME))
    reverse_order = [desc(_TIME), asc(_IS_MARKER)]
    timeline_df = _build_timeline(df, start_col, df, start_col, by)
    return (
        forward_fill(
            timeline_df, by, reverse_order, marker_time, end_col, find_hot_keys(df, by)
        )
        .where(~col(_IS_MARKER))
        .select(*df.columns, end_col)
    )
