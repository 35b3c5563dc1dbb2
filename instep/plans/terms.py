"""Term range filters for a run. Term codes are strings and are compared by code point."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from instep.sources.schemas import TableSchema
from instep.sources.tables import Tables

# The first term that the regular sync processes. Earlier terms are legacy data.
CUTOFF_TERM = "201240"

# Maximum number of terms in an IN filter. Beyond this, only the lower bound is narrowed.
_MAX_LISTED_TERMS = 1_000


@dataclass(frozen=True)
class Terms:
    """The half-open term range ``[since, before)``, optionally restricted to ``among``."""

    since: str | None = None
    before: str | None = None
    among: tuple[str, ...] | None = None

    def contain(self, column: str = "term_code") -> Column:
        """Return a range predicate that is never null and supports pushdown, even when negated."""
        term = col(column)
        in_range = term.isNotNull() & (term >= self.since if self.since else term > "")
        if self.before is not None:
            in_range &= term < self.before
        if self.among is not None:
            in_range &= term.isin(list(self.among))
        return in_range

    def narrowed_to(self, df: DataFrame) -> Terms:
        """Narrow the range to prune scans while still covering every in-range term of ``df``."""
        terms = get_earliest_terms(df.where(self.contain()), _MAX_LISTED_TERMS + 1)
        among = terms if len(terms) <= _MAX_LISTED_TERMS else self.among
        return replace(self, since=terms[0] if terms else self.since, among=among)


def get_earliest_terms(df: DataFrame, limit: int) -> tuple[str, ...]:
    """Return the first ``limit`` distinct term codes of ``df`` in ascending order."""
    sorted_terms = df.select("term_code").distinct().orderBy("term_code")
    return tuple(row.term_code for row in sorted_terms.take(limit))


CURRENT_TERMS = Terms(since=CUTOFF_TERM)
LEGACY_TERMS = Terms(before=CUTOFF_TERM)


def filter_since(
    df: DataFrame, cutoff: str = CUTOFF_TERM, column: str = "term_code"
) -> DataFrame:
    """Filter to rows in the cutoff term or later."""
    return df.where(Terms(since=cutoff).contain(column))


def read_tables_for_terms(
    tables: Tables, *schemas: TableSchema, terms: Terms = CURRENT_TERMS
) -> list[DataFrame]:
    """Read the input tables, filtering those with a ``term_code`` column to ``terms``."""
    tables.require(*schemas)
    return [
        tables.read(schema, terms.contain() if "term_code" in schema.columns else None)
        for schema in schemas
    ]
