"""String helpers that mirror the student database, which treats an empty string as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    current_user,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    replace,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

# Maximum lengths of a display name and a stored user id, in characters.
NAME_LENGTH = 30
USER_LENGTH = 30

_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD_START_PATTERN = r"\A[\p{L}\p{N}]"
_CAPITALISED_PATTERN = r"\A(?:[A-Z][a-z]*+(?:[ ,'-]++|\z))*+\z"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Other values, including whitespace, are unchanged."""
    return nullif(text, lit(""))


def trimmed(text: Column) -> Column:
    """Trim U+0020 spaces, but not tabs or no-break spaces. Return null if the result is empty."""
    return empty_to_null(trim(text))


def remove_prefix(text: Column, prefix: str) -> Column:
    """Remove every occurrence of ``prefix`` anywhere in the string and trim the result."""
    return trimmed(replace(text, lit(prefix)))


def add_prefix(text: Column, prefix: str) -> Column:
    """Prepend ``prefix``. If ``text`` is null, return just the prefix."""
    return concat_ws("", lit(prefix), text)


def capitalise_words(text: Column) -> Column:
    """Capitalise each alphanumeric token, so ``O'NEIL-ROSS`` becomes ``O'Neil-Ross``.

    Spark's ``initcap`` only treats spaces as word boundaries and would return ``O'neil-ross``.
    """

    def capitalise(token: Column) -> Column:
        word = concat(upper(substring(token, 1, 1)), lower(substr(token, lit(2))))
        return when(token.rlike(_WORD_START_PATTERN), word).otherwise(token)

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    capitalised = array_join(transform(tokens, capitalise), "")
    return when(text.rlike(_CAPITALISED_PATTERN), text).otherwise(capitalised)


def display_name(last: Column, first: Column) -> Column:
    """Format ``Last, First`` for reports. Never null: a missing first name becomes one space."""
    name = concat_ws(
        "", ltrim(last), lit(", "), coalesce(empty_to_null(first), lit(" "))
    )
    return capitalise_words(substring(name, 1, NAME_LENGTH))


def audit_user(*candidates: Column) -> Column:
    """Return the first non-empty candidate or the session user, uppercased and truncated."""
    user = coalesce(
        *(empty_to_null(c.cast("string")) for c in candidates), current_user()
    )
    return substring(upper(user), 1, USER_LENGTH)
