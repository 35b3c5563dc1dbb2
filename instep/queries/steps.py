"""Queries for each sync step, from selecting the latest versions to planning changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from instep.analysis import drift
from instep.functions.dates import seconds_between
from instep.operators import asof, diff, versions
from instep.plans import comments as sync
from instep.plans import people, run, terms
from instep.queries.common import (
    DEFAULT_RUN,
    read_tables_since_cutoff,
    read_sync_inputs,
    read_full_tables,
)
from instep.sources.schemas import (
    COMMENTS,
    EVENTS,
    IDENTITIES,
    LEVELS,
    PARAM_DEFS,
    PERSON_TERM_KEY,
    RUN_PARAMS,
    TIMED_WITHDRAWALS,
    WITHDRAWALS,
)
from instep.sources.tables import Tables


def resolve_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode or rejection reason for each submitted run."""
    return run.resolve_run_params(
        *read_full_tables(spark, data_dir, RUN_PARAMS, PARAM_DEFS)
    )


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withdrawal versions in scope for the sync, from the cutoff term onward."""
    return terms.filter_since(Tables.in_folder(spark, data_dir).as_stored(WITHDRAWALS))


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows of the identity history."""
    (identities,) = read_full_tables(spark, data_dir, IDENTITIES)
    return versions.filter_current_rows(identities).drop("change_ind")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withdrawal with the highest sequence number for each person and term."""
    withdrawals = Tables.in_folder(spark, data_dir).as_stored(TIMED_WITHDRAWALS)
    return versions.get_latest_versions(withdrawals, PERSON_TERM_KEY, "seq_no").drop(
        "versions"
    )


def expected_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected comment payloads: the latest withdrawal dates formatted as text."""
    return sync.build_expected_state(
        *read_tables_since_cutoff(spark, data_dir, WITHDRAWALS)
    )


def observed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed payloads: comment text without its prefix and surrounding spaces."""
    return sync.build_observed_state(
        *read_tables_since_cutoff(spark, data_dir, COMMENTS)
    )


def stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed comment payloads that do not match the latest withdrawals."""
    withdrawals, comments = read_tables_since_cutoff(
        spark, data_dir, WITHDRAWALS, COMMENTS
    )
    return diff.stale_rows(
        sync.build_observed_state(comments), sync.build_expected_state(withdrawals)
    )


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest withdrawals with no matching comment, before applying deletes."""
    withdrawals, comments = read_tables_since_cutoff(
        spark, data_dir, WITHDRAWALS, COMMENTS
    )
    return diff.missing_rows(
        sync.build_expected_state(withdrawals), sync.build_observed_state(comments)
    )


def expand_to_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comments, including correct ones, for each person-term with a stale comment."""
    withdrawals, comments = read_tables_since_cutoff(
        spark, data_dir, WITHDRAWALS, COMMENTS
    )
    expected = sync.build_expected_state(withdrawals)
    return diff.expand_to_group(
        sync.with_payload(comments), expected, PERSON_TERM_KEY
    ).drop("payload")


def rejoin_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withdrawal history for each missing comment, marking the version still shown."""
    return drift.missing_withdrawal_versions(
        *read_tables_since_cutoff(spark, data_dir, WITHDRAWALS, COMMENTS)
    )


def attach_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join withdrawals from the cutoff term onward to each person's current IDs and names."""
    return people.attach_identity(
        *read_tables_since_cutoff(spark, data_dir, WITHDRAWALS, IDENTITIES)
    )


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every name in the identity history for display in reports."""
    return people.with_display_name(*read_full_tables(spark, data_dir, IDENTITIES))


def canonical_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's parsed date and canonical text, flagging comments with no date."""
    (comments,) = read_full_tables(spark, data_dir, COMMENTS)
    return sync.canonicalize_comments(comments.drop("user_id", "activity_ts"))


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each withdrawal version to the study level rows effective as of its term."""
    withdrawals, levels = read_full_tables(spark, data_dir, WITHDRAWALS, LEVELS)
    return asof.asof_join(
        withdrawals, levels, ["person_id"], "term_code", "term_code_eff"
    )


def asof_join_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the user's most recent view and compute the lag in microseconds."""
    events = Tables.in_folder(spark, data_dir).as_stored(EVENTS)
    purchases, views = (
        events.where(col("event_type") == event_type).select(
            "user_id",
            col("event_id").alias(f"{event_type}_id"),
            col("ts").alias(f"{event_type}_ts"),
        )
        for event_type in ("purchase", "view")
    )
    lag = seconds_between(col("view_ts"), col("purchase_ts")) * 1_000_000
    return asof.asof_join(
        purchases, views, ["user_id"], "purchase_ts", "view_ts"
    ).select(
        "user_id", "purchase_id", "view_id", lag.cast("bigint").alias("lag_micros")
    )


def level_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study levels as term intervals from ``valid_from`` to ``valid_before`` (exclusive)."""
    (levels,) = read_full_tables(spark, data_dir, LEVELS)
    starts = levels.select(
        "person_id", "level_code", col("term_code_eff").alias("valid_from")
    )
    return asof.validity_intervals(
        starts.distinct(), ["person_id"], "valid_from", "valid_before"
    )


def delete_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned deletes: all comments for stale person-terms, with ID and name."""
    return sync.delete_candidates(
        *read_tables_since_cutoff(spark, data_dir, WITHDRAWALS, COMMENTS, IDENTITIES)
    )


def insert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned inserts: comments missing after the deletes, with ID and name."""
    inputs = read_sync_inputs(spark, data_dir)
    return sync.insert_candidates(
        sync.plan_sync(inputs, DEFAULT_RUN).ledger, inputs.identities
    )


def stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows a run would insert, with its user and start time as audit columns."""
    return sync.plan_sync(read_sync_inputs(spark, data_dir), DEFAULT_RUN).added


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per planned delete or insert, without recording a run or writing a report."""
    return sync.plan_sync(
        read_sync_inputs(spark, data_dir), DEFAULT_RUN
    ).ledger.change_log()


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the comments table after a sync, without publishing it."""
    return sync.plan_sync(read_sync_inputs(spark, data_dir), DEFAULT_RUN).table
