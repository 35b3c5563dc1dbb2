"""Analysis, approximation and model queries for the sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from instep.analysis import drift, estimates, history, identities, inputs
from instep.models.comment_classifier import classify_comments
from instep.models.duplicates import candidate_pairs, in_one_cluster, score_pairs
from instep.models.revision_risk import predict_revisions
from instep.plans.comments import plan_sync
from instep.plans.terms import CURRENT_TERMS
from instep.queries.common import (
    DEFAULT_RUN,
    read_tables_since_cutoff,
    read_sync_inputs,
    read_full_tables,
)
from instep.session import run_concurrently
from instep.sources.schemas import (
    COMMENT_LABELS,
    COMMENTS,
    DUPLICATE_REVIEWS,
    IDENTITIES,
    LEVELS,
    TERM_CODES,
    TIMED_WITHDRAWALS,
    WITHDRAWALS,
)
from instep.sources.scratch import materialize, work_folder, write_table
from instep.sources.snapshots import SnapshotTable
from instep.sources.tables import Tables

FIRST_SCORED_TERM = "202110"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sync's six inputs against their schemas and profile each declared column."""
    return inputs.profile_inputs(Tables.in_folder(spark, data_dir))


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows with a null or unknown person, term or level, and count them by column."""
    violations = inputs.find_all_foreign_key_violations(
        Tables.in_folder(spark, data_dir)
    )
    return inputs.count_violations(
        write_table(violations, work_folder(spark, "findings"))
    )


def drift_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between comments and withdrawals in each term."""
    return drift.drift_by_term(
        *read_tables_since_cutoff(spark, data_dir, WITHDRAWALS, COMMENTS)
    )


def stale_causes_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale comments by author and cause."""
    return drift.stale_causes_by_user(
        *read_tables_since_cutoff(spark, data_dir, WITHDRAWALS, COMMENTS)
    )


def wrong_level_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments with the correct date but the wrong level, which a sync leaves unchanged."""
    return drift.wrong_level_comments(
        *read_tables_since_cutoff(spark, data_dir, WITHDRAWALS, COMMENTS, LEVELS)
    )


def unresolved_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return withdrawals that would still lack a correct comment after a sync, with the reason."""
    sync_inputs = read_sync_inputs(spark, data_dir)
    plan = plan_sync(sync_inputs, DEFAULT_RUN).stored()
    synced = plan.table.where(CURRENT_TERMS.contain())
    return drift.unresolved_after_sync(
        sync_inputs.withdrawals, synced, sync_inputs.identities, plan.ledger
    )


def withdrawal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each withdrawal revision with its previous version."""
    withdrawals = Tables.in_folder(spark, data_dir).as_stored(TIMED_WITHDRAWALS)
    return history.withdrawal_revisions(withdrawals)


def withdrawals_at_term_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each withdrawal as of the end of its term, to identify outdated transcripts."""
    return history.withdrawals_at_term_end(
        *read_full_tables(spark, data_dir, TIMED_WITHDRAWALS, TERM_CODES)
    )


def withdrawals_by_term_and_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count effective withdrawals by term and level, for reconciliation against transcripts."""
    withdrawals, levels = read_tables_since_cutoff(spark, data_dir, WITHDRAWALS, LEVELS)
    return history.withdrawals_by_term_and_level(withdrawals, levels)


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persons without exactly one current identity, whom a sync skips or tries repeatedly."""
    withdrawals, comments, identities_df = read_tables_since_cutoff(
        spark, data_dir, WITHDRAWALS, COMMENTS, IDENTITIES
    )
    person_ids = withdrawals.select("person_id").union(comments.select("person_id"))
    return identities.identity_conflicts(person_ids, identities_df)


def external_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every external ID ever used to the person's current one, for tracing old listings."""
    return identities.external_id_crosswalk(
        *read_full_tables(spark, data_dir, IDENTITIES)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person records that belong to the same student, based on shared external IDs."""
    return identities.identity_clusters(*read_full_tables(spark, data_dir, IDENTITIES))


def match_duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate pairs of duplicate person records by name and academic history.

    Pairs linked by a shared external ID provide the training labels.
    """
    identities_df, *history_dfs = read_full_tables(
        spark, data_dir, IDENTITIES, LEVELS, WITHDRAWALS, COMMENTS
    )
    pairs, clusters = run_concurrently(
        spark,
        lambda: candidate_pairs(identities_df, *history_dfs),
        lambda: materialize(identities.identity_clusters(identities_df)),
    )
    return score_pairs(pairs, in_one_cluster(pairs, clusters))


def match_intake_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate duplicates, including intake records, using clerical reviews as labels."""
    tables = Tables.in_folder(spark, data_dir)
    identities_df, levels, comments = (
        identities.with_intake(tables, schema)
        for schema in (IDENTITIES, LEVELS, COMMENTS)
    )
    pairs = candidate_pairs(identities_df, levels, tables.read(WITHDRAWALS), comments)
    reviewed_pairs = identities.reviewed_pairs(tables.read(DUPLICATE_REVIEWS))
    return score_pairs(pairs, reviewed_pairs, min_score=0.5)


def approx_drifting_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many students have an incorrect transcript, using stored per-term sketches."""
    withdrawals, comments = read_tables_since_cutoff(
        spark, data_dir, WITHDRAWALS, COMMENTS
    )
    sketches = estimates.drifting_person_sketches(withdrawals, comments)
    stored_sketches = write_table(sketches, work_folder(spark, "drift-sketches"))
    return estimates.estimate_drifting_persons(stored_sketches)


def approx_comment_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-term quantiles of the lag between a withdrawal and its correct comment."""
    withdrawals, comments = read_tables_since_cutoff(
        spark, data_dir, TIMED_WITHDRAWALS, COMMENTS
    )
    return estimates.comment_lag_quantiles(withdrawals, comments)


def approx_frequent_stale_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent stale texts, which may need protecting before an update run."""
    return estimates.frequent_stale_texts(
        *read_tables_since_cutoff(spark, data_dir, WITHDRAWALS, COMMENTS)
    )


def approx_missing_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals that definitely lack a comment, using a stored summary of the comments."""
    withdrawals, comments = read_tables_since_cutoff(
        spark, data_dir, WITHDRAWALS, COMMENTS
    )
    table = SnapshotTable(spark, work_folder(spark, "comment-summary"))
    return estimates.find_definitely_missing(
        withdrawals, estimates.publish_comment_summary(comments, table)
    )


def classify_withdrawal_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manual labels and predict the probability that each text records a withdrawal."""
    labels, comments = read_full_tables(spark, data_dir, COMMENT_LABELS, COMMENTS)
    return classify_comments(
        labels, comments, work_folder(spark, "comment-classifier")
    ).scores


def predict_withdrawal_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent withdrawal's probability of revision from its first version."""
    withdrawals, terms = read_full_tables(
        spark, data_dir, TIMED_WITHDRAWALS, TERM_CODES
    )
    model_dir = work_folder(spark, "revision-model")
    return predict_revisions(withdrawals, terms, FIRST_SCORED_TERM, model_dir).scores
