"""Test batch job output and persisted state after success, failure and restart."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from instep.jobs import loads
from instep.jobs.backfill import backfill_steps, run_backfill
from instep.jobs.incremental import run_incremental
from instep.jobs.merge import merge_persons
from instep.jobs.pairs import sync_order_status
from instep.jobs.repair import repair_levels
from instep.jobs.requests import RequestBatch
from instep.jobs.runlog import RunLog
from instep.jobs.sync import SyncJob
from instep.jobs.undo import UndoRefused, undo_run
from instep.operators.checks import Check
from instep.plans.run import Mode, Run, RunRefused, get_latest_run_number
from instep.plans.terms import LEGACY_TERMS
from instep.queries import runs
from instep.sources.schemas import COMMENTS, REQUESTS, SYNC_INPUTS
from instep.sources.snapshots import (
    ConcurrentPublishError,
    StagedSnapshot,
    SnapshotTable,
)
from instep.sources.tables import Tables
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
from tests.odd_tables import generate_edge_case_rows, write_edge_case_tables

AUDIT_RUN = replace(RUN, number=8)
EXPECTED_COMMENTS = {
    (1, "UG", "201510", SAYS_MARCH, "CLERK", RUN.started): 1,
    comment(SAYS_APRIL, 3, "201520"): 1,
    comment("Merit list", 3, "201110"): 1,
}
JANE_REPORT_FIELDS = (
    "Doe, Jane                       S1          201510     UG           "
)
EXPECTED_LISTING = [
    "-" * 110,
    "Transaction  Student Name                    Student D#  Term Code  Level Code   "
    "Transcript Comment",
    "-" * 110,
    f"Delete       {JANE_REPORT_FIELDS}{SAYS_APRIL}",
    f"Insert       {JANE_REPORT_FIELDS}{SAYS_MARCH}",
    "The following records have errors:" + "-" * 76,
    f"Insert       Abel,                           201510     NULL         {SAYS_APRIL}     "
    " Insert Error: level_code is null",
    "-" * 110,
    "-" * 110,
    "CONTROL REPORT FOR SYNC RUN",
    "JOB RUN: 7",
    "Processed: 2",
    "Errors: 1",
    "SYNC Started at: 15-Jan-2024 01:04:05 PM",
    "SYNC Ended at: 15-Jan-2024 01:05:00 PM",
]


def make_sync_job(tables, base_dir, listed=True, **options):
    listing_dir = str(base_dir / "out") if listed else None
    return SyncJob.in_folder(tables, str(base_dir), listing_dir, **options)


def listings(base_dir, subdir="out"):
    """Return the lines of each non-hidden listing, keyed by run name."""
    return {
        run_dir.name: "".join(
            part.read_text() for part in sorted(run_dir.glob("part-*"))
        ).splitlines()
        for run_dir in (base_dir / subdir).glob("[!_.]*")
    }


def stop(*_args, **_kwargs):
    raise InterruptedError("stopped for the test")


@pytest.fixture
def job(spark, tmp_path):
    return make_sync_job(make_sample_tables(spark), tmp_path)


def test_audit_is_dry_run_of_update(job, tmp_path):
    audit = job.submit(AUDIT_RUN)
    assert not (tmp_path / "comments").exists()
    update = job.submit(RUN)

    assert collect_row_counts(job.target.read()) == EXPECTED_COMMENTS
    assert collect_row_counts(audit.ledger.change_log()) == collect_row_counts(
        update.ledger.change_log()
    )
    assert collect_row_counts(update.totals) == {(1, 1, 1, 2): 1}
    assert collect_row_counts(update.quarantine, "person_id", "failed_check") == {
        (2, "null_level"): 1
    }
    audit_listing = [
        line.replace("JOB RUN: 7", "JOB RUN: 8") for line in EXPECTED_LISTING
    ]
    assert listings(tmp_path) == {"SYNC-7": EXPECTED_LISTING, "SYNC-8": audit_listing}


def test_run_without_changes_publishes_nothing(spark, tmp_path):
    job = make_sync_job(
        make_sample_tables(spark, identities=[]), tmp_path, verbose=True
    )
    assert collect_row_counts(job.submit(RUN).totals) == {(0, 0, 0, 0): 1}
    assert job.target.head().version == 0
    assert listings(tmp_path)["SYNC-7"][:2] == [
        "No record is processed by SYNC" + "-" * 80,
        "SYNC Total Time Consumed in seconds:      55",
    ]


@pytest.mark.parametrize(
    ("number", "first_line"),
    [
        (9, "SYNC ERROR: the run mode of SYNC-9 is invalid"),
        (10, "No run mode provided."),
    ],
)
def test_invalid_or_missing_run_mode_is_rejected_and_reported(
    job, tmp_path, number, first_line
):
    with pytest.raises(RunRefused):
        job.submit(replace(RUN, number=number))
    (lines,) = listings(tmp_path).values()
    footer = [
        *EXPECTED_LISTING[8:10],
        f"JOB RUN: {number}",
        "Processed:",
        "Errors:",
        *EXPECTED_LISTING[13:],
    ]
    assert lines == [first_line, *footer]
    assert job.target.head().version == 0


def test_duplicate_parameter_definition_makes_every_run_ambiguous(spark, tmp_path):
    tables = make_sample_tables(spark, param_defs=[("SYNC", "01", "Run mode")] * 2)
    with pytest.raises(RunRefused, match="ambiguous"):
        make_sync_job(tables, tmp_path, listed=False).submit(RUN)
    with pytest.raises(RunRefused, match="no run"):
        get_latest_run_number(tables, Mode.UPDATE)


def test_job_does_not_start_without_valid_run(spark, tmp_path, monkeypatch):
    write_edge_case_tables(tmp_path, {**generate_edge_case_rows(), "param_defs": []})
    monkeypatch.setattr(runs, "work_folder", lambda *_: str(tmp_path))
    assert collect_row_counts(
        runs.run_job(spark, str(tmp_path)), "status", "processed"
    ) == {("refused", None): 1}
    (lines,) = listings(tmp_path, "listings").values()
    assert lines[0] == "No run mode provided."
    for query in (runs.sync_update_run, runs.sync_audit_run, runs.sync_listing):
        with pytest.raises(RunRefused):
            query(spark, str(tmp_path))


def test_write_failure_leaves_table_unchanged(job, tmp_path):
    failing_expr = when(col("term_code") < "2012", raise_error("bad block")).otherwise(
        "STAFF"
    )
    comments_df = (
        job.tables.read(COMMENTS).repartition(2).withColumn("user_id", failing_expr)
    )
    with pytest.raises(Exception, match="bad block"):
        replace(job, tables=job.tables.replacing(COMMENTS.name, comments_df)).submit(
            RUN
        )
    assert job.target.head().version == 0
    (lines,) = listings(tmp_path).values()
    assert lines[0].startswith("SYNC ERROR: ")

    job.submit(RUN)
    assert collect_row_counts(job.target.read()) == EXPECTED_COMMENTS


def test_retry_after_failure_between_publish_and_listing_is_idempotent(
    job, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunLog, "finish", stop)
        job.submit(RUN)
    assert listings(tmp_path) == {}

    assert job.submit(RUN) == job.submit(RUN)
    assert job.target.head().version == 1
    assert listings(tmp_path) == {"SYNC-7": EXPECTED_LISTING}


@pytest.mark.parametrize("input_changes", [False, True])
def test_restart_reuses_staged_output_unless_input_changed(
    spark, tmp_path, input_changes
):
    tables = make_sample_tables(spark)
    input_dir = tmp_path / "inputs"
    for schema in SYNC_INPUTS:
        write_rows(
            input_dir / f"{schema.name}.parquet",
            schema,
            tables.as_stored(schema).collect(),
        )
    prepared = make_sync_job(Tables.in_folder(spark, str(input_dir)), tmp_path).prepare(
        RUN, Mode.UPDATE
    )
    added_rows = [comment("Late remark", 3, "201110")] if input_changes else []
    if added_rows:
        rows = [*tables.as_stored(COMMENTS).collect(), *added_rows]
        write_rows(input_dir / f"{COMMENTS.name}.parquet", COMMENTS, rows)

    restarted_job = make_sync_job(Tables.in_folder(spark, str(input_dir)), tmp_path)
    assert (restarted_job.execute(RUN, Mode.UPDATE) != prepared.record) == input_changes
    assert collect_row_counts(restarted_job.comments()) == {
        **EXPECTED_COMMENTS,
        **dict.fromkeys(added_rows, 1),
    }
    assert listings(tmp_path) == {"SYNC-7": EXPECTED_LISTING}


def test_table_and_run_record_use_zstd_compression(job, tmp_path):
    job.submit(RUN)
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")
    ]
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}


def test_publish_fails_after_concurrent_write(job):
    prepared = job.prepare(RUN, Mode.UPDATE)
    job.load_target()
    with pytest.raises(ConcurrentPublishError):
        prepared.publish()
    assert job.log.finished(RUN) is None


def test_partitioned_target_reuses_files_of_unchanged_partitions(spark, tmp_path):
    comments = [comment("Merit list", 3, "201110"), comment("Merit list", 3, "201610")]
    job = make_sync_job(
        make_sample_tables(spark, transcript_comments=comments),
        tmp_path,
        False,
        by_term=True,
    )
    before = job.load_target()
    job.execute(RUN, Mode.UPDATE)
    after = job.target.head()
    assert set(collect_row_counts(after.read(), "term_code")) == {
        ("201110",),
        ("201510",),
        ("201520",),
    }
    assert after.read(["201110"]).inputFiles() == before.read(["201110"]).inputFiles()


def test_watermark_advances_only_on_publish(spark, tmp_path, monkeypatch):
    initial_watermark = datetime(2020, 1, 1)
    activity_ts = datetime(2021, 1, 1)
    old_row = (3, "201520", 1, MARCH, EARLIER_TIMESTAMP)
    new_row = (1, "201510", 1, MARCH, activity_ts)
    job = make_sync_job(
        make_sample_tables(spark, withdrawals=[old_row, new_row]),
        tmp_path,
        listed=False,
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedSnapshot, "publish", stop)
        run_incremental(job, RUN, Mode.UPDATE, initial_watermark)
    run_incremental(job, AUDIT_RUN, Mode.AUDIT, initial_watermark)
    assert job.target.head().notes == {}

    record = run_incremental(job, RUN, Mode.UPDATE, initial_watermark)
    assert collect_row_counts(record.ledger.change_log(), "person_id") == {(1,): 2}
    assert collect_row_counts(job.target.read()) == EXPECTED_COMMENTS
    assert job.target.head().notes == {"mark": activity_ts.isoformat()}

    # The stored watermark now filters out the first row; the second has a future timestamp.
    incoming_rows = [
        (3, "201520", 2, MARCH, activity_ts),
        (3, "201530", 1, APRIL, datetime(2099, 1, 1)),
    ]
    tables = make_sample_tables(spark, withdrawals=[new_row, *incoming_rows])
    next_run = replace(RUN, number=11)
    record = run_incremental(
        replace(job, tables=tables), next_run, Mode.UPDATE, initial_watermark
    )
    assert collect_row_counts(record.ledger.change_log(), "action", "term_code") == {
        ("Insert", "201530"): 1
    }
    assert job.target.head().notes == {"mark": RUN.started.isoformat()}


def test_watermark_only_first_run_preserves_initial_comments(spark, tmp_path):
    job = make_sync_job(make_sample_tables(spark), tmp_path, listed=False, by_term=True)
    initial_comments = collect_row_counts(job.comments())
    run_incremental(job, RUN, Mode.UPDATE, first_mark=datetime(2020, 1, 1))
    assert "mark" in job.target.head().notes
    assert collect_row_counts(job.comments()) == initial_comments

    job.execute(replace(RUN, number=11), Mode.UPDATE)
    assert collect_row_counts(job.target.read()) == EXPECTED_COMMENTS


def test_interrupted_backfill_resumes_without_reprocessing_terms(
    spark, odd_dir, tmp_path
):
    job = make_sync_job(
        Tables.in_folder(spark, odd_dir), tmp_path, listed=False, by_term=True
    )
    later_term_comments = collect_row_counts(
        job.comments().where("term_code >= '201240'")
    )
    assert next(backfill_steps(job, RUN, LEGACY_TERMS, terms_per_step=1)) == ("201130",)
    assert list(backfill_steps(job, RUN, LEGACY_TERMS)) == [("20124",)]

    summary_df = run_backfill(job, RUN, LEGACY_TERMS)
    assert job.target.head().version == 2
    assert set(collect_row_counts(summary_df)) == set(
        run_reference_sql("sync_legacy_backfill", odd_dir)[1]
    )
    assert (
        collect_row_counts(job.comments().where("term_code >= '201240'"))
        == later_term_comments
    )


def test_undo_restores_input_including_duplicates(spark, odd_dir, tmp_path):
    job = make_sync_job(
        Tables.in_folder(spark, odd_dir), tmp_path, False, by_term=True, journal=True
    )
    before = collect_row_counts(job.comments())
    job.prepare(RUN, Mode.UPDATE).publish(mark="moved")
    assert collect_row_counts(job.comments()) != before

    restored = undo_run(job, RUN)
    assert (collect_row_counts(job.target.read()), restored.notes) == (before, {})
    with pytest.raises(UndoRefused, match="not published by"):
        undo_run(job, RUN)


def test_undo_is_not_published_when_result_differs_from_prior_state(spark, tmp_path):
    job = make_sync_job(make_sample_tables(spark), tmp_path, listed=False, journal=True)
    job.execute(RUN, Mode.UPDATE)
    changed_tables = make_sample_tables(spark, transcript_comments=[])
    with pytest.raises(UndoRefused, match="does not lead back"):
        undo_run(replace(job, tables=changed_tables), RUN)
    assert collect_row_counts(job.target.read()) == EXPECTED_COMMENTS


def test_order_status_sync_is_idempotent(spark, odd_dir, tmp_path):
    tables = Tables.in_folder(spark, odd_dir)
    first, second = (
        sync_order_status(tables, str(tmp_path), Mode.UPDATE) for _ in range(2)
    )
    assert first.totals.first().processed == len(
        run_reference_sql("reconcile_order_status", odd_dir)[1]
    )
    assert second.totals.first().processed == 0
    assert SnapshotTable(spark, str(tmp_path / "target")).head().version == 1


def test_request_batches_apply_cumulatively_and_keep_logs(spark, tmp_path):
    def make_request(request_id, action, text, person_id=1):
        return (
            request_id,
            action,
            person_id,
            "UG",
            "201510",
            text,
            None,
            EARLIER_TIMESTAMP,
        )

    def make_batch():
        return RequestBatch(
            make_df(spark, COMMENTS, [comment("old")] * 2), str(tmp_path), RUN
        )

    valid_requests = [
        make_request(1, "Delete", "old"),
        make_request(2, "Insert", "new"),
    ]
    requests_df = make_df(
        spark,
        REQUESTS,
        [*valid_requests, make_request(3, "Insert", "x", person_id=None)] * 2,
    )
    assert collect_row_counts(
        make_batch().delete(requests_df).log, "comment_text", "copies"
    ) == {("old", 2): 1}
    insert_result = make_batch().insert(requests_df)
    assert collect_row_counts(insert_result.comments, "comment_text", "user_id") == {
        ("new", "CLERK"): 1
    }
    assert collect_row_counts(
        insert_result.quarantine, "request_id", "failed_check"
    ) == {(3, "null_person"): 1}
    replay_result = make_batch().apply_in_order(requests_df)
    assert replay_result.log.isEmpty()
    assert collect_row_counts(replay_result.comments) == collect_row_counts(
        insert_result.comments
    )


def test_merge_load_is_idempotent(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    first_df = make_df(
        spark, "k int, n int, v string", [(1, 5, "a"), (2, 5, "b"), (3, 5, "c")]
    )
    second_df = make_df(
        spark, "k int, n int, v string", [(1, 4, "late"), (2, 6, None), (4, 1, "d")]
    )
    loads.merge_load(table, first_df, 1, ["k"], "n")
    merged = loads.merge_load(table, second_df, 2, ["k"], "n")
    expected = {(1, 5, "a"): 1, (2, 6, None): 1, (3, 5, "c"): 1, (4, 1, "d"): 1}
    assert collect_row_counts(merged.read(), "k", "n", "v") == expected
    assert collect_row_counts(loads.load_totals(merged)) == {(2, 1, 1, 1, 4): 1}

    assert loads.merge_load(table, second_df, 2, ["k"], "n").version == merged.version
    replayed_as_new_load = loads.merge_load(table, second_df, 3, ["k"], "n")
    assert collect_row_counts(replayed_as_new_load.read(), "k", "n", "v") == expected
    assert collect_row_counts(loads.load_totals(replayed_as_new_load)) == {
        (3, 0, 0, 3, 4): 1
    }


@pytest.mark.parametrize("apply", [RequestBatch.insert, RequestBatch.apply_in_order])
def test_request_batch_is_idempotent(spark, tmp_path, apply):
    null_text_df = make_df(
        spark,
        REQUESTS,
        [(1, "Insert", 1, "UG", "201510", None, None, EARLIER_TIMESTAMP)],
    )
    initial_df = make_df(spark, COMMENTS, [comment("old")])
    first, second = (
        apply(RequestBatch(initial_df, str(tmp_path), RUN), null_text_df)
        for _ in range(2)
    )
    assert (collect_row_counts(second.comments), collect_row_counts(second.log)) == (
        collect_row_counts(first.comments),
        collect_row_counts(first.log),
    )
    assert SnapshotTable(spark, str(tmp_path / "comments")).read().count() == 2


def test_footer_end_time_is_captured_after_publish(job, tmp_path, monkeypatch):
    def fake_end_time(run):
        return run.started + timedelta(hours=job.target.head().version)

    monkeypatch.setattr(Run, "end_time", fake_end_time)
    job.execute(RUN, Mode.UPDATE)
    assert listings(tmp_path)["SYNC-7"][-1] == "SYNC Ended at: 15-Jan-2024 02:04:05 PM"


def test_next_run_picks_up_manual_edits_from_new_extract(spark, tmp_path):
    job = make_sync_job(make_sample_tables(spark), tmp_path, listed=False, by_term=True)
    job.execute(RUN, Mode.UPDATE)
    (synced_row, *_), manual_row = EXPECTED_COMMENTS, comment("Prize", 1, "201020")
    extract_df = make_df(
        spark, COMMENTS, [synced_row, comment(SAYS_MARCH, 3, "201520"), manual_row]
    )

    job.with_extract(extract_df).execute(AUDIT_RUN, Mode.AUDIT)
    assert collect_row_counts(job.comments()) == EXPECTED_COMMENTS
    job.with_extract(extract_df).execute(replace(RUN, number=11), Mode.UPDATE)
    repaired_row = (3, "UG", "201520", SAYS_APRIL, "CLERK", RUN.started)
    assert collect_row_counts(job.comments()) == {
        synced_row: 1,
        repaired_row: 1,
        manual_row: 1,
    }

    in_sync_df = make_df(spark, COMMENTS, [synced_row, repaired_row])
    job.with_extract(in_sync_df).execute(replace(RUN, number=12), Mode.UPDATE)
    assert collect_row_counts(job.comments()) == {synced_row: 1, repaired_row: 1}
    assert collect_row_counts(job.target.at(1).read()) == EXPECTED_COMMENTS


def test_rejected_deletes_are_kept_and_listed_first_with_counts_for_verbose_account(
    spark, tmp_path
):
    rejected_rows = [comment(SAYS_MARCH, level="zz")] * 2
    tables = make_sample_tables(
        spark, transcript_comments=[*rejected_rows, comment("Note"), comment(None)]
    )
    level_check = Check("unknown_level", "level_code", allowed=["UG"])
    job = make_sync_job(
        tables, tmp_path, delete_checks=[level_check], verbose_account="CLERK"
    )

    # Two duplicate rows times two stale payloads give four delete attempts. The rows already
    # have the correct date, so no insert is needed.
    assert collect_row_counts(job.submit(RUN).totals) == {(1, 1, 4 + 1, 2): 1}
    assert collect_row_counts(job.comments().where("person_id = 1")) == {
        rejected_rows[0]: 2,
        comment(None): 1,
    }
    lines = listings(tmp_path)["SYNC-7"]
    errors = [line.rpartition("  ")[2] for line in lines if " Error: " in line]
    assert errors == [
        *["Delete Error: unknown_level"] * 4,
        "Insert Error: level_code is null",
    ]
    assert "SYNC Total Records Deleted:               1" in lines

    job.submit(replace(AUDIT_RUN, user="other"))
    assert not any("Total Records" in line for line in listings(tmp_path)["SYNC-8"])


def test_overlap_includes_late_row_and_rewrites_only_its_partition(spark, tmp_path):
    watermark = datetime(2020, 1, 1)
    late_row = (1, "201510", 3, MARCH, watermark - timedelta(days=100))
    job = make_sync_job(
        make_sample_tables(spark, withdrawals=[late_row]),
        tmp_path,
        listed=False,
        by_term=True,
    )
    before = job.load_target()
    assert run_incremental(job, AUDIT_RUN, Mode.AUDIT, watermark).ledger.rows.isEmpty()

    run_incremental(job, RUN, Mode.UPDATE, watermark, overlap=timedelta(days=400))
    assert collect_row_counts(job.comments()) == EXPECTED_COMMENTS
    assert job.target.head().partitions_changed_since(before) == ["201510"]


def test_repair_moves_misplaced_comments_to_each_effective_level_once(spark, tmp_path):
    unchanged_rows = [
        comment(SAYS_MARCH, level="GR"),
        comment(SAYS_APRIL),
        comment(SAYS_APRIL, 2),
    ]
    tables = make_sample_tables(
        spark,
        transcript_comments=[
            *unchanged_rows,
            comment(SAYS_MARCH),
            *[comment("05-Mar-2015")] * 2,
        ],
        study_levels=[(1, "201010", "GR"), (1, "201010", "LW"), (2, "201010", None)],
    )
    first, second = (
        repair_levels(tables, str(tmp_path), RUN, Mode.UPDATE) for _ in range(2)
    )
    head = SnapshotTable(spark, str(tmp_path / "comments")).head()
    moved_row = (1, "LW", "201510", SAYS_MARCH, "CLERK", RUN.started)
    assert (head.version, collect_row_counts(head.read())) == (
        1,
        dict.fromkeys([*unchanged_rows, moved_row], 1),
    )
    assert (collect_row_counts(first.totals), collect_row_counts(second.totals)) == (
        {(1, 2, 0, 3): 1},
        {(0, 0, 0, 0): 1},
    )


def test_merge_persons_preserves_all_rows_and_version_order(spark, tmp_path):
    later_ts = EARLIER_TIMESTAMP + timedelta(days=1)
    rows = {
        "identities": [(person_id, "S1", "a", "b", None) for person_id in (1, 2, None)],
        "intake_identities": [(7, "T7", "a", "b", None), (8, "T8", "a", "b", None)],
        "duplicate_reviews": [(7, 2, True), (2, 7, None), (8, 1, True), (1, 8, False)],
        "withdrawals": [
            (1, "201510", 5, MARCH, later_ts),
            (1, "201510", 9, APRIL, None),
            (2, "201510", 5, None, EARLIER_TIMESTAMP),
            (2, "201520", 4, MARCH, EARLIER_TIMESTAMP),
        ],
        "transcript_comments": [comment("own"), comment("no withdrawal", 2, "201530")],
        "intake_comments": [comment("orphan", 7), comment("stranger", 8)],
        "intake_levels": [(7, "201010", "UG")],
    }
    write_edge_case_tables(tmp_path, rows)
    merged = merge_persons(
        Tables.in_folder(spark, str(tmp_path)), str(tmp_path / "merged")
    )

    assert collect_row_counts(merged.survivors) == {(1, 1): 1, (2, 1): 1, (7, 1): 1}
    assert collect_row_counts(merged.read("identities"), "person_id") == {
        (1,): 3,
        (8,): 1,
        (None,): 1,
    }
    assert collect_row_counts(merged.read("study_levels")) == {
        (1, "201010", "UG", 7): 1
    }
    assert set(
        collect_row_counts(
            merged.read(COMMENTS.name), "person_id", "comment_text", "reunited"
        )
    ) == {
        (1, "own", False),
        (1, "no withdrawal", False),
        (1, "orphan", True),
        (8, "stranger", False),
    }
    assert set(
        collect_row_counts(merged.read("withdrawals").drop("eff_date", "activity_ts"))
    ) == {
        (1, "201510", 1, 2, 5),
        (1, "201510", 2, 1, 5),
        (1, "201510", 3, 1, 9),
        (1, "201520", 4, 2, 4),
    }
