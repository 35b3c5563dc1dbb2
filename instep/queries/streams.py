"""Queries that run each streaming job over all available data in the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from instep.queries.common import DEFAULT_RUN, read_full_tables
from instep.sources.schemas import (
    PERSON_PAIR_KEY,
    COMMENTS,
    REQUESTS,
    TIMED_WITHDRAWALS,
    WITHDRAWALS,
    TableSchema,
)
from instep.sources.scratch import work_folder
from instep.sources.tables import Tables, table_path
from instep.streaming import requests, withdrawals
from instep.streaming.feeds import read_feed


def _read_table_feed(
    spark: SparkSession, data_dir: str, schema: TableSchema
) -> DataFrame:
    return read_feed(spark, table_path(data_dir, schema.name), schema)


def stream_comment_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sync comments with incoming withdrawal versions."""
    feed = _read_table_feed(spark, data_dir, WITHDRAWALS)
    tables = Tables.in_folder(spark, data_dir)
    job = withdrawals.CommentSyncJob(
        feed, tables, work_folder(spark, "comment-stream"), DEFAULT_RUN
    )
    return job.catch_up().result().select(*PERSON_PAIR_KEY)


def stream_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest withdrawal for each person-term from the version feed."""
    feed = _read_table_feed(spark, data_dir, WITHDRAWALS)
    return (
        withdrawals.LatestVersionsJob(feed, work_folder(spark, "latest-stream"))
        .catch_up()
        .result()
    )


def stream_enrich_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming withdrawal with a proposed comment or the reason none can be built."""
    feed = _read_table_feed(spark, data_dir, WITHDRAWALS)
    tables = Tables.in_folder(spark, data_dir)
    job = withdrawals.ProposedCommentsJob(
        feed, tables, work_folder(spark, "proposal-stream")
    )
    return job.catch_up().result()


def stream_daily_withdrawal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the withdrawal feed by entry date, including late rows."""
    feed = _read_table_feed(spark, data_dir, TIMED_WITHDRAWALS)
    return (
        withdrawals.DailyCountsJob(feed, work_folder(spark, "daily-stream"))
        .catch_up()
        .result()
    )


def stream_overdue_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return withdrawal versions with no matching transcript comment within seven days."""
    feeds = (
        _read_table_feed(spark, data_dir, schema)
        for schema in (TIMED_WITHDRAWALS, COMMENTS)
    )
    job = withdrawals.OverdueCommentsJob(*feeds, work_folder(spark, "overdue-stream"))
    return job.catch_up().result()


def stream_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated requests with their status: accepted or the validation that failed."""
    job = requests.RequestIngestionJob(
        _read_table_feed(spark, data_dir, REQUESTS), work_folder(spark, "intake")
    )
    return (
        job.catch_up()
        .result()
        .select("request_id", "action", *PERSON_PAIR_KEY, "status")
    )


def stream_apply_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each requested comment key exists initially and after its latest request."""
    feed, (comments,) = _read_table_feed(spark, data_dir, REQUESTS), read_full_tables(
        spark, data_dir, COMMENTS
    )
    job = requests.RequestedKeysJob(
        feed, comments, work_folder(spark, "request-stream")
    )
    return job.catch_up().result()
