"""End-to-end sync runs that publish a table or a listing."""

from __future__ import annotations

import posixpath
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from instep.functions.dates import local_timestamp_literal
from instep.functions.text import audit_user, trimmed
from instep.jobs import sync
from instep.jobs.backfill import run_backfill
from instep.jobs.incremental import run_incremental
from instep.jobs.pairs import sync_order_status
from instep.jobs.requests import RequestBatch
from instep.jobs.sync import SyncJob
from instep.jobs.undo import undo_run
from instep.operators.checks import format_error
from instep.operators.diff import compare_row_counts, table_diff
from instep.plans.comments import (
    CONSERVATIVE_SYNC_SPEC,
    NAMED_COMMENT_COLUMNS,
    build_lookup_checks,
    build_named_change_log,
)
from instep.plans.run import Mode, Run, RunRefused, get_latest_run_number
from instep.plans.terms import LEGACY_TERMS
from instep.queries.common import DEFAULT_RUN, create_sync_job
from instep.sources.schemas import PERSON_PAIR_KEY, REQUESTS, SYNC_INPUTS
from instep.sources.scratch import work_folder
from instep.sources.tables import Tables

FIRST_MARK = datetime(2023, 1, 1)
NEXT_NIGHTLY_RUN = Run(
    DEFAULT_RUN.number + 1,
    DEFAULT_RUN.user,
    started=DEFAULT_RUN.started + timedelta(days=1),
)

_TOTAL_COLUMNS = ("inserted", "deleted", "errors", "processed")


def _resolve_latest_run(job: SyncJob, mode: Mode) -> Run:
    """Return the latest run in ``mode``. If there is none, write a failure listing and raise."""
    with job.log.listing_failures(DEFAULT_RUN):
        return replace(
            DEFAULT_RUN,
            number=get_latest_run_number(job.tables.require(*SYNC_INPUTS), mode),
        )


def sync_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the latest run submitted in update mode and return the published comments."""
    job = create_sync_job(spark, data_dir, listed=True)
    job.execute(_resolve_latest_run(job, Mode.UPDATE), Mode.UPDATE)
    return job.comments()


def sync_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the latest run submitted in audit mode and return the changes it would make."""
    job = create_sync_job(spark, data_dir, listed=True)
    return build_named_change_log(
        job.execute(_resolve_latest_run(job, Mode.AUDIT), Mode.AUDIT).ledger
    )


def sync_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the latest run submitted in update mode and read back its text listing."""
    job = create_sync_job(spark, data_dir, listed=True)
    run = _resolve_latest_run(job, Mode.UPDATE)
    job.execute(run, Mode.UPDATE)
    return job.log.read_listing(run)


def run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the latest update run as a scheduler would; return its number, status and totals.

    If there is no valid update run, write a failure listing and return the status ``refused``.
    """
    tables = Tables.in_folder(spark, data_dir)
    work_dir = work_folder(spark, "sync")
    listing_dir = posixpath.join(work_dir, "listings")
    try:
        run_number = _resolve_latest_run(
            SyncJob.in_folder(tables, work_dir, listing_dir), Mode.UPDATE
        ).number
    except RunRefused:
        run_number, status = None, "refused"
        totals = spark.range(1).select(
            *(lit(None).cast("bigint").alias(column) for column in _TOTAL_COLUMNS)
        )
    else:
        status, totals = (
            "finished",
            sync.run_job(
                tables, work_dir, run_number, listing_dir, DEFAULT_RUN.user
            ).totals,
        )
    run_no_col = lit(run_number).cast("bigint").alias("run_no")
    return totals.select(run_no_col, lit(status).alias("status"), *_TOTAL_COLUMNS)


def sync_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid changes and return the quarantined rows, one per failed insert attempt."""
    run_record = create_sync_job(spark, data_dir).execute(DEFAULT_RUN, Mode.UPDATE)
    return run_record.quarantine.select(*NAMED_COMMENT_COLUMNS, "action", "error")


def sync_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute two consecutive nightly runs and return the second run's changes.

    A null comment is stale but cannot be deleted, so its sibling comment is rewritten on every run.
    """
    job = create_sync_job(spark, data_dir)
    job.execute(DEFAULT_RUN, Mode.UPDATE)
    return job.execute(NEXT_NIGHTLY_RUN, Mode.UPDATE).ledger.change_log()


def sync_new_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, apply staff requests to the live table, then sync its next nightly extract.

    Return the comments published by the second run.
    """
    job = create_sync_job(spark, data_dir)
    job.execute(DEFAULT_RUN, Mode.UPDATE)
    batch = RequestBatch(job.comments(), work_folder(spark, "extract"), DEFAULT_RUN)
    extract = batch.apply_in_order(job.tables.read(REQUESTS)).comments
    job.with_extract(extract).execute(NEXT_NIGHTLY_RUN, Mode.UPDATE)
    return job.comments()


def sync_delete_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, rejecting deletes with an unknown term or level, and return each change's outcome."""
    job = create_sync_job(spark, data_dir, listed=True)
    run_record = replace(job, delete_checks=build_lookup_checks(job.tables)).execute(
        DEFAULT_RUN, Mode.UPDATE
    )
    failed_check = col("failed_check")
    return run_record.ledger.rows.select(
        "action",
        *PERSON_PAIR_KEY,
        format_error(col("action"), failed_check).alias("error"),
        when(failed_check.isNull(), 0)
        .otherwise(col("attempts"))
        .alias("failed_attempts"),
    )


def sync_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visible rows per term after a run is interrupted, restarted and resubmitted."""
    job = create_sync_job(spark, data_dir, listed=True)
    job.load_target()

    def count_visible_rows(stage: str) -> DataFrame:
        return _count_rows_by_term(job, DEFAULT_RUN).select(
            lit(stage).alias("stage"), "*"
        )

    job.prepare(DEFAULT_RUN, Mode.UPDATE)
    stage_counts = [count_visible_rows("stopped")]
    for stage in ("restarted", "repeated"):
        job.execute(DEFAULT_RUN, Mode.UPDATE)
        stage_counts.append(count_visible_rows(stage))
    return reduce(DataFrame.union, stage_counts)


def _count_rows_by_term(job: SyncJob, run: Run) -> DataFrame:
    """Count the stored comments per term, and those whose audit columns match ``run``."""
    is_inserted_by_run = (col("user_id") == audit_user(lit(run.user))) & (
        col("activity_ts") == local_timestamp_literal(run.started)
    )
    return (
        job.comments()
        .groupBy("term_code")
        .agg(
            count("*").alias("row_count"),
            count_if(is_inserted_by_run).alias("inserted_rows"),
        )
    )


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a target partitioned by term and report which partitions were rewritten."""
    job = create_sync_job(spark, data_dir, by_term=True)
    before = job.load_target()
    job.execute(DEFAULT_RUN, Mode.UPDATE)
    after = job.target.head()
    term_dfs = (snapshot.read().select("term_code") for snapshot in (before, after))
    is_rewritten = col("term_code").isin(after.partitions_changed_since(before))
    return compare_row_counts(*term_dfs, "rows_before", "rows_after").withColumn(
        "rewritten", is_rewritten.eqNullSafe(True)
    )


def sync_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync only the person-term keys modified since the watermark and return the changes."""
    job = create_sync_job(spark, data_dir, by_term=True)
    return run_incremental(
        job, DEFAULT_RUN, Mode.UPDATE, FIRST_MARK
    ).ledger.change_log()


def sync_legacy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the terms before the cutoff, and count each one's changes and remaining rows."""
    return run_backfill(
        create_sync_job(spark, data_dir, by_term=True), DEFAULT_RUN, LEGACY_TERMS
    )


def sync_with_lookup_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, rejecting inserts with an unknown term or level, and return each insert's outcome."""
    job = create_sync_job(spark, data_dir)
    run_record = replace(job, checks=build_lookup_checks(job.tables)).execute(
        DEFAULT_RUN, Mode.UPDATE
    )
    outcome = coalesce("failed_check", lit("inserted"))
    return run_record.ledger.inserts.select(*PERSON_PAIR_KEY, outcome.alias("outcome"))


def sync_withdrawal_comments_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with deletes restricted to incorrect withdrawal comments, and return the changes."""
    job = create_sync_job(spark, data_dir, spec=CONSERVATIVE_SYNC_SPEC)
    return job.execute(DEFAULT_RUN, Mode.UPDATE).ledger.change_log()


def sync_undo_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a run, roll it back, and return the journal used for the rollback."""
    job = create_sync_job(spark, data_dir, journal=True)
    run_record = job.execute(DEFAULT_RUN, Mode.UPDATE)
    if job.target.head().version:
        undo_run(job, DEFAULT_RUN)
    return run_record.journal


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sync's net changes by diffing the snapshots before and after it."""
    job = create_sync_job(spark, data_dir)
    before = job.load_target().read()
    job.execute(DEFAULT_RUN, Mode.UPDATE)
    return table_diff(
        before.select(*PERSON_PAIR_KEY), job.target.read().select(*PERSON_PAIR_KEY)
    )


def reconcile_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's status with its latest line item and return the changes."""
    tables = Tables.in_folder(spark, data_dir)
    run_record = sync_order_status(
        tables, work_folder(spark, "order-status"), Mode.UPDATE
    )
    return run_record.ledger.change_log().withColumn("status", trimmed(col("status")))
