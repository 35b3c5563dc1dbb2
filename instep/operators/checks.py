"""Declarative data quality checks. Invalid rows are labelled and rejected without failing a job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from instep.operators.skew import flag_matches

# Maximum message length, excluding the " Insert Error: " or " Delete Error: " prefix.
MESSAGE_LENGTH = 120

INSERT = "Insert"
DELETE = "Delete"


@dataclass(frozen=True)
class Check:
    """Require ``column`` to be non-null and, if ``allowed`` is given, one of those values.

    ``allowed`` is a list, or a lookup table whose first column holds the values. Failing rows
    are labelled with ``name``; their error text uses ``message``, falling back to ``name``.
    """

    name: str
    column: str
    allowed: Sequence[str] | DataFrame | None = None
    message: str | None = None


def flag_known(
    df: DataFrame,
    column: str,
    lookup_df: DataFrame,
    flag_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col``: whether ``column`` is in the lookup's first column. Nulls never match."""
    return flag_matches(
        df, lookup_df.select(lookup_df[0].alias(column)), flag_col, like
    )


def format_error(action: Column, reason: Column) -> Column:
    """Format an error message for logs and listings. Returns null if either input is null."""
    return concat(lit(" "), action, lit(" Error: "), reason)


def label_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``failed_check``, the first check that each row fails, and its ``error`` message.

    ``df`` must have an ``action`` column. Both new columns are null for valid rows, and ``error``
    is also null if the action is neither an insert nor a delete.
    """
    flagged_df = df
    failed_check = message = lit(None).cast("string")
    for index, check in reversed(list(enumerate(checks))):
        value = col(check.column)
        if isinstance(check.allowed, DataFrame):
            flagged_df = flag_known(
                flagged_df, check.column, check.allowed, f"_known_{index}", df
            )
            is_invalid = ~col(f"_known_{index}")
        elif check.allowed is None:
            is_invalid = value.isNull()
        else:
            is_invalid = value.isNull() | ~value.isin(*check.allowed)
        failed_check = when(is_invalid, check.name).otherwise(failed_check)
        message = when(
            is_invalid, (check.message or check.name)[:MESSAGE_LENGTH]
        ).otherwise(message)

    action = when(col("action").isin(INSERT, DELETE), col("action"))
    error = format_error(action, message)
    return flagged_df.select(
        *df.columns, failed_check.alias("failed_check"), error.alias("error")
    )


def split_rejects(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows unchanged, and the rejects with ``failed_check`` and ``error``."""
    labelled_df = label_failures(df, checks)
    is_valid = col("failed_check").isNull()
    return labelled_df.where(is_valid).select(*df.columns), labelled_df.where(~is_valid)
