"""Table maintenance outside the sync: requests, loads, compaction and archiving."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from instep.analysis.drift import unrelated_comments
from instep.jobs import loads
from instep.jobs.merge import merge_persons
from instep.jobs.repair import repair_levels
from instep.jobs.requests import RequestBatch, validate_requests
from instep.jobs.sync import SyncJob
from instep.operators import versions
from instep.plans.comments import build_lookup_checks
from instep.plans.requests import REQUEST_CHECKS
from instep.plans.run import Mode
from instep.queries.common import (
    DEFAULT_RUN,
    read_tables_since_cutoff,
    read_full_tables,
)
from instep.sources.schemas import (
    PERSON_PAIR_KEY,
    COMMENTS,
    IDENTITIES,
    PERSON_TERM_KEY,
    REQUESTS,
    TIMED_WITHDRAWALS,
)
from instep.sources.scratch import work_folder, write_table
from instep.sources.snapshots import SnapshotTable
from instep.sources.tables import Tables

LOAD_BOUNDS = (datetime(2020, 6, 1), datetime(2023, 12, 1))


def _create_request_batch(
    spark: SparkSession, data_dir: str
) -> tuple[RequestBatch, DataFrame]:
    comments, requests = read_full_tables(spark, data_dir, COMMENTS, REQUESTS)
    return RequestBatch(comments, work_folder(spark, "requests"), DEFAULT_RUN), requests


def apply_comment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all queued requests in order and return the published comments."""
    batch, requests = _create_request_batch(spark, data_dir)
    return batch.apply_in_order(requests).comments


def delete_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the queued delete requests and return the remaining comments."""
    batch, requests = _create_request_batch(spark, data_dir)
    return batch.delete(requests).comments


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the queued insert requests into the comments and return the inserted rows."""
    batch, requests = _create_request_batch(spark, data_dir)
    return batch.insert(requests).log.select("request_id", *COMMENTS.columns)


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected requests separately and return each one's validation result."""
    tables = Tables.in_folder(spark, data_dir)
    checks = (*REQUEST_CHECKS, *build_lookup_checks(tables))
    valid, rejects = validate_requests(
        tables.read(REQUESTS), checks, work_folder(spark, "screening")
    )
    return rejects.unionByName(valid, allowMissingColumns=True).select(
        "request_id", "action", "failed_check", "error"
    )


def upsert_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert withdrawals into a latest-version table in three loads and return per-load totals."""
    withdrawals = Tables.in_folder(spark, data_dir).as_stored(TIMED_WITHDRAWALS)
    table = SnapshotTable(spark, work_folder(spark, "latest-withdrawals"))
    null_date_count = count_if(col("eff_date").isNull()).alias("undated_rows")
    batches = loads.split_by_time(withdrawals, "activity_ts", LOAD_BOUNDS)
    totals = [
        loads.load_totals(
            loads.merge_load(table, batch, load_number, PERSON_TERM_KEY, "seq_no"),
            null_date_count,
        )
        for load_number, batch in enumerate(batches, start=1)
    ]
    return reduce(DataFrame.union, totals)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish comments, keeping each key's earliest row and a ``copies`` count."""
    (comments,) = read_full_tables(spark, data_dir, COMMENTS)
    deduplicated = versions.deduplicate_by_key(
        comments, PERSON_PAIR_KEY, ["activity_ts", "user_id"]
    )
    table = SnapshotTable(spark, work_folder(spark, "compacted-comments"))
    return table.head().replace(deduplicated).publish().read()


def archive_unrelated_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the unrelated comments that an update run would hard-delete, partitioned by term."""
    unrelated = unrelated_comments(
        *read_tables_since_cutoff(spark, data_dir, COMMENTS, IDENTITIES)
    )
    return write_table(
        unrelated, work_folder(spark, "comment-archive"), partition_by="term_code"
    )


def repair_wrong_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign correctly dated comments to the effective levels and return the stored table."""
    tables = Tables.in_folder(spark, data_dir)
    work_dir = work_folder(spark, "level-repair")
    repair_levels(tables, work_dir, DEFAULT_RUN, Mode.UPDATE)
    return SyncJob.in_folder(tables, work_dir).comments()


def merge_duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four student tables with duplicate persons merged, and return the comments."""
    merged = merge_persons(
        Tables.in_folder(spark, data_dir), work_folder(spark, "merged-persons")
    )
    return merged.read(COMMENTS.name)
