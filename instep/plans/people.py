"""Lookups for a person's current identity and effective academic level in a term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from instep.functions.text import display_name
from instep.operators.asof import asof_join
from instep.operators.skew import (
    SALT,
    many_to_many_join,
    prefilter_by_join_keys,
    salt_join_inputs,
)
from instep.operators.versions import filter_current_rows, deduplicate_by_key
from instep.sources.scratch import materialize

NAME = ("external_id", "display_name")


def with_display_name(identities: DataFrame) -> DataFrame:
    """Replace ``last_name`` and ``first_name`` with the ``display_name`` used in reports."""
    name = display_name(col("last_name"), col("first_name"))
    return identities.withColumn("display_name", name).drop("last_name", "first_name")


def attach_identity(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Add the current ID and name, one row per identity. Persons without one are dropped."""
    return many_to_many_join(
        df, filter_current_rows(identities).drop("change_ind"), ["person_id"]
    )


def count_current_identities(identities: DataFrame) -> DataFrame:
    """Return the ``current_identities`` count for each person who has at least one."""
    identity_count = count("*").alias("current_identities")
    return filter_current_rows(identities).groupBy("person_id").agg(identity_count)


def with_report_names(
    df: DataFrame, identities: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Add each person's first current ID and name in report sort order.

    ``summary_df`` is a summary table of ``df``. Name deduplication shares the join's shuffle.
    """
    current_df = prefilter_by_join_keys(
        filter_current_rows(identities), summary_df, ["person_id"]
    )
    names_df = with_display_name(current_df).select("person_id", *NAME)
    df, names_df, join_keys = salt_join_inputs(
        df, names_df, ["person_id"], like=summary_df
    )
    deduplicated_df = deduplicate_by_key(
        names_df, join_keys, ["display_name", "external_id"]
    ).drop("copies")
    return df.join(deduplicated_df, join_keys).drop(SALT)


def expand_by_identity(groups: DataFrame, identities: DataFrame) -> DataFrame:
    """Repeat each row for every distinct current ID and name of its person.

    ``attempts`` is multiplied by the number of identity rows that share the ID and name.
    """
    groups = materialize(groups)
    current_df = prefilter_by_join_keys(
        filter_current_rows(identities), groups, ["person_id"]
    )
    name_counts = (
        with_display_name(current_df)
        .groupBy("person_id", *NAME)
        .agg(count("*").alias("_copies"))
    )
    return (
        many_to_many_join(groups, name_counts, ["person_id"], like_right=current_df)
        .withColumn("attempts", col("attempts") * col("_copies"))
        .drop("_copies")
    )


def join_effective_levels(
    df: DataFrame, levels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every distinct ``level_code`` effective as of its term, including null.

    Adds ``term_code_eff``, the term in which the level took effect, and ``level_rows``, the
    number of matching level records.
    """
    return asof_join(
        df,
        levels,
        ["person_id"],
        "term_code",
        "term_code_eff",
        how,
        count_as="level_rows",
    )
