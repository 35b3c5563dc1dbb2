"""Measure drift between comments and withdrawals, its causes, and what a sync will not repair.

All functions expect inputs that are already filtered to the relevant terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from instep.functions.dates import date_text, matches_date_pattern
from instep.functions.text import trimmed
from instep.operators.asof import asof_join
from instep.operators.diff import compare_row_counts, missing_rows
from instep.operators.skew import flag_matches, salted_join
from instep.operators.versions import get_latest_versions, rejoin_versions
from instep.plans.comments import (
    WITHDRAWAL_PREFIX,
    build_expected_state,
    build_observed_state,
    with_payload,
)
from instep.plans.people import count_current_identities
from instep.plans.reconcile import ChangeLedger
from instep.sources.schemas import PERSON_TERM_KEY
from instep.sources.scratch import materialize

STATES = ("in_sync", "uncommented", "wrong", "mixed", "orphan")


def compare_comments(withdrawals: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``payload``, ``due`` (the expected payload), ``has_withdrawal`` and ``is_stale``."""
    expected = build_expected_state(withdrawals).select(
        *PERSON_TERM_KEY, col("payload").alias("due"), lit(True).alias("has_withdrawal")
    )
    has_withdrawal = col("has_withdrawal").isNotNull()
    return salted_join(
        with_payload(comments), expected, PERSON_TERM_KEY, "left"
    ).withColumns(
        {
            "has_withdrawal": has_withdrawal,
            "is_stale": ~(has_withdrawal & col("payload").eqNullSafe(col("due"))),
        }
    )


def drift_by_term(withdrawals: DataFrame, comments: DataFrame) -> DataFrame:
    """Count the person-terms in each of :data:`STATES` and compute the drift rate per term."""
    is_expected = col("_due") > 0
    is_observed = col("_shown") > 0
    has_match = bool_or(is_expected & is_observed)
    has_mismatch = bool_or(~is_expected)
    state = (
        when(~bool_or(is_expected), "orphan")
        .when(has_match & has_mismatch, "mixed")
        .when(has_match, "in_sync")
        .when(has_mismatch, "wrong")
        .otherwise("uncommented")
    )
    return (
        compare_row_counts(
            build_expected_state(withdrawals),
            build_observed_state(comments),
            "_due",
            "_shown",
        )
        .groupBy(*PERSON_TERM_KEY)
        .agg(state.alias("state"))
        .groupBy("term_code")
        .agg(
            *(count_if(col("state") == name).alias(name) for name in STATES),
            (count_if(col("state") != "in_sync") / count("*")).alias("drift_rate"),
        )
    )


def stale_causes_by_user(withdrawals: DataFrame, comments: DataFrame) -> DataFrame:
    """Count stale comments and distinct affected persons by author and cause."""
    payload, date = col("payload"), col("_date")
    normalized_date = {"_date": when(matches_date_pattern(payload), lower(payload))}
    stale = (
        compare_comments(withdrawals, comments)
        .where("is_stale")
        .withColumns(normalized_date)
    )
    historical_dates = withdrawals.select(
        *PERSON_TERM_KEY, lower(date_text(col("eff_date"))).alias("_date")
    )
    skew_reference = with_payload(comments).withColumns(normalized_date)
    cause = (
        when(payload.isNull(), "blank")
        .when(date.isNull(), "other_text")
        .when(~col("has_withdrawal"), "no_withdrawal")
        .when(date == lower("due"), "month_case")
        .when(col("_was_due"), "superseded")
        .otherwise("wrong_date")
    )
    return (
        flag_matches(stale, historical_dates, "_was_due", skew_reference)
        .groupBy("user_id", cause.alias("cause"))
        .agg(
            count("*").alias("comment_rows"),
            count_distinct("person_id").alias("persons"),
        )
    )


def missing_withdrawal_versions(
    withdrawals: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return all versions of withdrawals with no correct comment, flagging any in a comment."""
    # Wrap the join key in an array so that a null payload matches a null date.
    observed = build_observed_state(comments).select(
        *PERSON_TERM_KEY, array("payload").alias("_date")
    )
    with_date_key = withdrawals.withColumn("_date", array(date_text(col("eff_date"))))
    versions = materialize(
        flag_matches(with_date_key, observed, "on_transcript").drop("_date")
    )
    missing = (
        get_latest_versions(versions, PERSON_TERM_KEY, "seq_no")
        .where(~col("on_transcript"))
        .select(
            *PERSON_TERM_KEY,
            date_text(col("eff_date")).alias("due"),
            col("seq_no").alias("_latest"),
        )
    )
    is_latest = col("seq_no") == col("_latest")
    return rejoin_versions(missing, versions, PERSON_TERM_KEY).select(
        *withdrawals.columns, "due", is_latest.alias("is_latest"), "on_transcript"
    )


def correct_comments_by_level(
    withdrawals: DataFrame, comments: DataFrame, levels: DataFrame
) -> DataFrame:
    """Count comments with the expected payload (``comment_rows``) per person, term and level.

    Adds ``levels_in_force``, and ``is_misplaced`` if that array is non-empty but lacks this level.
    """
    correct_counts = materialize(
        compare_comments(withdrawals, comments)
        .where(~col("is_stale"))
        .groupBy(*PERSON_TERM_KEY, "level_code", "due")
        .agg(count("*").alias("comment_rows"))
    )
    # collect_set is bounded by the number of distinct level codes, regardless of the row count.
    level_sets = levels.groupBy("person_id", "term_code_eff").agg(
        sort_array(collect_set("level_code")).alias("levels_in_force")
    )
    effective_levels = col("levels_in_force")
    return asof_join(
        correct_counts, level_sets, ["person_id"], "term_code", "term_code_eff"
    ).withColumn(
        "is_misplaced",
        (size(effective_levels) > 0)
        & ~array_contains(effective_levels, col("level_code")).eqNullSafe(True),
    )


def wrong_level_comments(
    withdrawals: DataFrame, comments: DataFrame, levels: DataFrame
) -> DataFrame:
    """Find comments with the correct date at a level not in effect. The sync ignores levels."""
    misplaced = correct_comments_by_level(withdrawals, comments, levels).where(
        "is_misplaced"
    )
    expected_levels = array_join("levels_in_force", ",").alias("expected_levels")
    return misplaced.select(
        *PERSON_TERM_KEY, "level_code", expected_levels, "comment_rows"
    )


def unrelated_comments(comments: DataFrame, identities: DataFrame) -> DataFrame:
    """Find non-withdrawal comments, which a regular update run permanently deletes."""
    text = col("comment_text")
    unrelated = comments.where(
        ~text.contains(WITHDRAWAL_PREFIX) & ~matches_date_pattern(trimmed(text))
    )
    return salted_join(
        unrelated, count_current_identities(identities), ["person_id"], "left_semi"
    )


def unresolved_after_sync(
    withdrawals: DataFrame,
    synced_comments: DataFrame,
    identities: DataFrame,
    ledger: ChangeLedger,
) -> DataFrame:
    """Return the withdrawals that still have no match in ``synced_comments``, with a ``reason``.

    ``rows_lost`` counts the comments the run deleted for that person-term without replacing them.
    """
    change_summary = ledger.rows.groupBy(*PERSON_TERM_KEY).agg(
        F.sum("copies").alias("rows_lost"),
        F.min("failed_check").alias("_failed_check"),
    )
    reason = when(col("current_identities").isNull(), "no_identity").otherwise(
        coalesce("_failed_check", lit("no_level"))
    )
    return (
        missing_rows(
            build_expected_state(withdrawals), build_observed_state(synced_comments)
        )
        .join(change_summary, list(PERSON_TERM_KEY), "left")
        .join(count_current_identities(identities), "person_id", "left")
        .select(
            *PERSON_TERM_KEY,
            col("payload").alias("due"),
            reason.alias("reason"),
            coalesce("rows_lost", lit(0)).alias("rows_lost"),
        )
    )
