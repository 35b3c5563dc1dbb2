import json
from datetime import datetime

from instep.cli import main
from instep.sources.schemas import PERSON_PAIR_KEY, COMMENTS
from instep.sources.snapshots import SnapshotTable
from instep.sources.tables import Tables
from tests.helpers import (
    EARLIER_TIMESTAMP,
    MARCH,
    SAYS_APRIL,
    SAYS_MARCH,
    collect_row_counts,
    run_reference_sql,
    comment,
)
from tests.odd_tables import write_edge_case_tables


def write_single_student_extract(tmp_path, name, comments, entered=EARLIER_TIMESTAMP):
    """Write an extract for one synthetic student with a March withdrawal and return its CLI args.

    Runs 1 to 3 are configured in update mode.
    """
    rows = {
        "withdrawals": [(1, "201510", 1, MARCH, entered)],
        "transcript_comments": comments,
        "identities": [(1, "S1", "doe", "jane", None)],
        "study_levels": [(1, "201010", "UG")],
        "run_params": [("SYNC", run_number, "01", "U") for run_number in (1, 2, 3)],
        "param_defs": [("SYNC", "01", "Run mode")],
        "term_codes": [("201510", None, None)],
        "level_codes": [("UG",), ("GR",)],
    }
    write_edge_case_tables(tmp_path / name, rows)
    return ["--inputs", str(tmp_path / name), "--store", str(tmp_path)]


def run_sync_command(tmp_path, *args):
    return main(["sync", "--listings", str(tmp_path / "out"), *args])


def read_published_comments(spark, tmp_path):
    comments_df = SnapshotTable(spark, str(tmp_path / "comments")).read()
    return collect_row_counts(comments_df, "level_code", "comment_text")


def test_sync_publishes_changes_and_undo_reverts_them(spark, odd_dir, tmp_path, capsys):
    common_args = ["--inputs", odd_dir, "--store", str(tmp_path), "--run", "51"]
    target = SnapshotTable(spark, str(tmp_path / "comments"))
    assert (
        main(
            [
                "sync",
                *common_args,
                "--listings",
                str(tmp_path / "out"),
                "--user",
                "night",
            ]
        )
        == 0
    )

    totals = json.loads(capsys.readouterr().out)
    columns, (expected,) = run_reference_sql("control_totals", odd_dir)
    assert tuple(totals[column] for column in columns) == expected
    assert target.read().where("user_id = 'NIGHT'").count() == totals["inserted"]
    assert (tmp_path / "out" / "SYNC-51").is_dir()

    assert main(["undo", *common_args]) == 0
    assert collect_row_counts(target.read()) == collect_row_counts(
        Tables.in_folder(spark, odd_dir).read(COMMENTS)
    )


def test_invalid_run_mode_returns_nonzero_exit_code(spark, odd_dir, tmp_path, capsys):
    path_args = [
        "--inputs",
        odd_dir,
        "--store",
        str(tmp_path),
        "--listings",
        str(tmp_path / "out"),
    ]
    assert main(["sync", *path_args, "--run", "52"]) == 1
    assert "refused: the run mode of SYNC-52 is invalid" in capsys.readouterr().err


def test_query_and_stream_commands_match_reference_sql(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "stale")
    assert main(["query", "stale_rows", "--inputs", odd_dir, "--out", output_path]) == 0
    assert set(collect_row_counts(spark.read.parquet(output_path))) == set(
        run_reference_sql("stale_rows", odd_dir)[1]
    )

    assert (
        main(
            ["stream", "requested-keys", "--inputs", odd_dir, "--store", str(tmp_path)]
        )
        == 0
    )
    key_counts = collect_row_counts(
        SnapshotTable(spark, str(tmp_path / "keys")).read(), *PERSON_PAIR_KEY
    )
    assert key_counts.keys() == {
        row[:4] for row in run_reference_sql("stream_apply_requests", odd_dir)[1]
    }


def test_new_extract_requires_flag_for_sync_and_undo(spark, tmp_path):
    first_args = write_single_student_extract(tmp_path, "first", [])
    second_args = write_single_student_extract(
        tmp_path, "second", [comment(SAYS_APRIL), comment("Prize", 1, "201020")]
    )
    assert (
        run_sync_command(tmp_path, *first_args, "--run", "1")
        == run_sync_command(tmp_path, *second_args, "--run", "2")
        == 0
    )
    assert read_published_comments(spark, tmp_path) == {("UG", SAYS_MARCH): 1}

    assert run_sync_command(tmp_path, *second_args, "--run", "3", "--new-extract") == 0
    assert read_published_comments(spark, tmp_path) == {
        ("UG", SAYS_MARCH): 1,
        ("UG", "Prize"): 1,
    }
    assert main(["undo", *second_args, "--run", "3"]) == 1
    assert main(["undo", *second_args, "--run", "3", "--new-extract"]) == 0
    assert read_published_comments(spark, tmp_path) == {
        ("UG", SAYS_APRIL): 1,
        ("UG", "Prize"): 1,
    }


def test_overlap_includes_late_withdrawal_before_watermark(spark, tmp_path):
    path_args = write_single_student_extract(
        tmp_path, "late", [comment(SAYS_APRIL)], entered=datetime(2019, 12, 1)
    )
    incremental_args = [*path_args, "--incremental", "2020-01-01"]
    assert (
        run_sync_command(tmp_path, *incremental_args, "--run", "1", "--overlap", "30")
        == 0
    )
    assert not SnapshotTable(spark, str(tmp_path / "comments")).head().written

    assert (
        run_sync_command(tmp_path, *incremental_args, "--run", "2", "--overlap", "32")
        == 0
    )
    assert read_published_comments(spark, tmp_path) == {("UG", SAYS_MARCH): 1}
    assert main(["undo", *path_args, "--run", "2"]) == 0
    assert read_published_comments(spark, tmp_path) == {("UG", SAYS_APRIL): 1}
    assert (
        SnapshotTable(spark, str(tmp_path / "comments")).head().partition_by
        == "term_code"
    )


def test_listing_shows_rejected_deletes_and_counts_for_verbose_account(spark, tmp_path):
    path_args = write_single_student_extract(
        tmp_path, "extract", [comment(SAYS_APRIL, level="zz"), comment("Note")]
    )
    sync_args = [
        "--run",
        "1",
        "--check-deletes",
        "--user",
        "clerk",
        "--verbose-account",
        "clerk",
    ]
    assert run_sync_command(tmp_path, *path_args, *sync_args) == 0

    assert read_published_comments(spark, tmp_path) == {
        ("zz", SAYS_APRIL): 1,
        ("UG", SAYS_MARCH): 1,
    }
    listing = "".join(
        part.read_text() for part in (tmp_path / "out" / "SYNC-1").glob("part-*")
    )
    assert "Delete Error: unknown_level" in listing
    assert "SYNC Total Records Deleted:" in listing


def test_repair_levels_writes_only_with_update_flag(spark, tmp_path, capsys):
    path_args = write_single_student_extract(
        tmp_path, "extract", [comment(SAYS_MARCH, level="GR")]
    )
    assert main(["repair-levels", *path_args, "--run", "1"]) == 0
    assert json.loads(capsys.readouterr().out)["processed"] == 2
    assert not (tmp_path / "comments").exists()

    assert main(["repair-levels", *path_args, "--run", "2", "--update"]) == 0
    assert read_published_comments(spark, tmp_path) == {("UG", SAYS_MARCH): 1}
