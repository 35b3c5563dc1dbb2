"""Test that streaming jobs give exact results despite out-of-order input and mid-batch failures."""

from collections import Counter
from datetime import timedelta
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from instep.sources.schemas import (
    COMMENTS,
    PERSON_TERM_KEY,
    REQUESTS,
    TIMED_WITHDRAWALS,
    WITHDRAWALS,
)
from instep.sources.snapshots import StagedSnapshot, SnapshotTable
from instep.sources.tables import SchemaMismatch, Tables
from instep.streaming.feeds import read_feed
from instep.streaming.requests import RequestedKeysJob, RequestIngestionJob
from instep.streaming.stores import BatchTable, KeyedTable
from instep.streaming.withdrawals import (
    CommentSyncJob,
    DailyCountsJob,
    LatestVersionsJob,
    OverdueCommentsJob,
    ProposedCommentsJob,
)
from tests.event_log import recording
from tests.helpers import (
    APRIL,
    EARLIER_TIMESTAMP,
    MARCH,
    RUN,
    SAYS_APRIL,
    SAYS_MARCH,
    collect_row_counts,
    run_reference_sql,
    comment,
    make_df,
    make_sample_tables,
    write_rows,
)
from tests.odd_tables import generate_edge_case_rows

FEED_SCHEMAS = (TIMED_WITHDRAWALS, COMMENTS, REQUESTS)
JOB_FACTORIES = {
    "stream_comment_sync": lambda feed, tables, output_dir: CommentSyncJob(
        feed(), tables, output_dir, RUN
    ),
    "stream_latest_version": lambda feed, _, output_dir: LatestVersionsJob(
        feed(), output_dir
    ),
    "stream_enrich_withdrawals": lambda feed, tables, output_dir: ProposedCommentsJob(
        feed(), tables, output_dir
    ),
    "stream_daily_withdrawal_counts": lambda feed, _, output_dir: DailyCountsJob(
        feed(), output_dir
    ),
    "stream_overdue_comments": lambda feed, _, output_dir: OverdueCommentsJob(
        feed(), feed(COMMENTS), output_dir
    ),
    "stream_request_intake": lambda feed, _, output_dir: RequestIngestionJob(
        feed(REQUESTS), output_dir
    ),
    "stream_apply_requests": lambda feed, tables, output_dir: RequestedKeysJob(
        feed(REQUESTS), tables.read(COMMENTS), output_dir
    ),
}


class LandingZone:
    """Source directories that simulate file arrivals for streaming jobs."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir
        self._numbers = count()
        self.store = str(base_dir / "store")
        for schema in FEED_SCHEMAS:
            (base_dir / schema.name).mkdir()

    def deliver(self, schema, rows):
        write_rows(
            self._folder / schema.name / f"{next(self._numbers)}.parquet", schema, rows
        )

    def feed(self, schema=TIMED_WITHDRAWALS):
        return read_feed(self._spark, str(self._folder / schema.name), schema)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def fail_after_first_publish(patch):
    """Make a micro-batch publish only its first table, then fail before Spark commits the batch."""
    original_publish = StagedSnapshot.publish
    call_counter = count()

    def publish_and_fail(staged_snapshot, *args, **kwargs):
        if next(call_counter) == 0:
            original_publish(staged_snapshot, *args, **kwargs)
        raise InterruptedError("stopped for the test")

    patch.setattr(StagedSnapshot, "publish", publish_and_fail)


@pytest.mark.parametrize("name", JOB_FACTORIES)
def test_job_matches_sql_after_out_of_order_batches_and_restarts(
    spark, odd_dir, inbox, monkeypatch, name
):
    rows_by_feed = {
        schema.name: generate_edge_case_rows()[schema.name] for schema in FEED_SCHEMAS
    }
    for rows in rows_by_feed.values():
        Random(0).shuffle(rows)

    def create_job():
        return JOB_FACTORIES[name](
            inbox.feed, Tables.in_folder(spark, odd_dir), inbox.store
        )

    for batch_index in range(3):
        for schema in FEED_SCHEMAS:
            inbox.deliver(schema, rows_by_feed[schema.name][batch_index::3])
        job = create_job()
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_after_first_publish(patch)
                job.catch_up()
        else:
            job.catch_up()

    columns, expected_rows = run_reference_sql(name, odd_dir)
    assert collect_row_counts(create_job().catch_up().result(), *columns) == Counter(
        expected_rows
    )


def test_comment_deleted_by_intermediate_version_is_restored_unchanged(spark, inbox):
    job = CommentSyncJob(inbox.feed(), make_sample_tables(spark), inbox.store, RUN)
    initial_rows = collect_row_counts(job.result())

    inbox.deliver(
        TIMED_WITHDRAWALS,
        [(1, "201510", 1, MARCH, None), (2, "201510", 1, MARCH, None)],
    )
    assert collect_row_counts(
        job.catch_up().result().where("person_id = 1"), "comment_text"
    ) == {(SAYS_MARCH,): 1}

    inbox.deliver(
        TIMED_WITHDRAWALS,
        [(1, "201510", 2, APRIL, None), (2, "201510", 2, APRIL, None)],
    )
    assert collect_row_counts(job.catch_up().result()) == initial_rows
    assert collect_row_counts(job.quarantine.read(), "person_id", "comment_text") == {
        (2, SAYS_APRIL): 1
    }


def test_keyed_table_defers_compaction_and_rewrites_only_affected_terms(
    spark, tmp_path
):
    schema = "person_id bigint, term_code string, batch int"
    table = KeyedTable(spark, str(tmp_path), schema, PERSON_TERM_KEY, fold_every=3)
    expected_rows = [
        (1, "201510", -1),
        (1, "202340", -1),
        (2, "202340", -1),
        (2, "202340", -1),
    ]
    table.start_with(make_df(spark, schema, expected_rows))
    initial_files = set(table.read().inputFiles())

    # Each batch replaces one person's rows in the later term with num_rows new rows.
    for batch_id, (person_id, num_rows) in enumerate(
        [(1, 0), (3, 2), (1, 1), (3, 0), (3, 1)], start=1
    ):
        rows = [(person_id, "202340", batch_id)] * num_rows
        affected_keys = table.touched(
            make_df(spark, schema, [(person_id, "202340", 0)]).select(*PERSON_TERM_KEY)
        )
        table.upsert(batch_id, affected_keys, make_df(spark, schema, rows))
        table.upsert(
            batch_id, affected_keys, make_df(spark, schema, [(person_id, "202340", 99)])
        )
        expected_rows = [
            row for row in expected_rows if row[:2] != (person_id, "202340")
        ] + rows

        assert collect_row_counts(table.read()) == Counter(expected_rows)
        assert collect_row_counts(table.lookup(affected_keys)) == Counter(rows)
        assert len(initial_files & set(table.read().inputFiles())) == (
            2 if batch_id < 3 else 1
        )


def test_batch_table_periodically_compacts_appended_folders(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "batch int", fold_every=3)
    folder_counts = []
    for batch_id in range(10):
        table.append(batch_id, make_df(spark, "batch int", [(batch_id,)]))
        folder_counts.append(len(SnapshotTable(spark, str(tmp_path)).head().folders))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_row_counts(table.read()) == {
        (batch_id,): 1 for batch_id in range(10)
    }


def test_read_feed_rejects_missing_column(inbox):
    inbox.deliver(WITHDRAWALS, [(1, "201510", 1, MARCH)])
    with pytest.raises(SchemaMismatch, match="withdrawals.activity_ts is absent"):
        inbox.feed(TIMED_WITHDRAWALS)


def test_late_arriving_comment_dated_within_deadline_clears_alert(inbox):
    job = OverdueCommentsJob(inbox.feed(), inbox.feed(COMMENTS), inbox.store)
    assert job.result().isEmpty()
    inbox.deliver(
        TIMED_WITHDRAWALS,
        [(1, "201510", 1, MARCH, EARLIER_TIMESTAMP - timedelta(days=7))],
    )
    assert collect_row_counts(job.catch_up().result()) == {
        (1, "201510", 1, EARLIER_TIMESTAMP, None): 1
    }
    assert job.due(EARLIER_TIMESTAMP).isEmpty()
    assert job.due(EARLIER_TIMESTAMP + timedelta(seconds=1)).count() == 1

    inbox.deliver(COMMENTS, [comment(SAYS_MARCH)])
    assert job.catch_up().result().isEmpty()


def test_keyed_table_lookup_reads_only_matching_buckets(spark, tmp_path):
    schema = "person_id bigint, term_code string"
    table = KeyedTable(spark, str(tmp_path), schema, PERSON_TERM_KEY, person_buckets=4)
    rows = [
        (person_id, term) for person_id in range(40) for term in ("201510", "202340")
    ]
    table.start_with(make_df(spark, schema, rows))
    matched_df = table.lookup(table.touched(make_df(spark, schema, [(7, "202340")])))
    assert collect_row_counts(matched_df) == {(7, "202340"): 1}
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 8)
    with pytest.raises(ValueError, match="buckets per term"):
        KeyedTable(spark, str(tmp_path), schema, PERSON_TERM_KEY, person_buckets=5)


def test_request_batches_do_not_rescan_comments(spark, odd_dir, inbox, tmp_path):
    comments_df = Tables.in_folder(spark, odd_dir).read(COMMENTS)
    job = RequestedKeysJob(inbox.feed(REQUESTS), comments_df, inbox.store)
    inbox.deliver(REQUESTS, generate_edge_case_rows()[REQUESTS.name][:50])
    with recording(spark, tmp_path) as log:
        job.catch_up()
    assert log.scans("starting_keys")
    assert not log.scans("transcript_comments")
