from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from instep.session import run_concurrently
from instep.sources.listing import read_report, write_report
from instep.sources.schemas import LEVELS
from instep.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from instep.sources.snapshots import ConcurrentPublishError, SnapshotTable
from instep.sources.tables import SchemaMismatch, Tables, scan_table
from tests.helpers import collect_row_counts, make_df, settings, write_rows

KEY_VALUE_SCHEMA = "k string, v int"


def to_local_path(uri):
    return Path(urlparse(uri).path)


def test_scan_selects_declared_columns_and_converts_empty_strings_to_null(
    spark, tmp_path
):
    source_schema = (
        "extra int, level_code string, PERSON_ID bigint, term_code_eff string"
    )
    write_rows(
        tmp_path / "study_levels.parquet" / "part.parquet",
        source_schema,
        [(9, "", 1, " ")],
    )
    make_df(spark, source_schema, [(9, "", 1, " ")]).createOrReplaceGlobalTempView(
        "study_levels"
    )
    for tables in (
        Tables.in_folder(spark, str(tmp_path)),
        Tables.in_catalog(spark, "global_temp"),
    ):
        levels_df = tables.read(LEVELS)
        assert levels_df.columns == list(LEVELS.columns)
        assert collect_row_counts(levels_df) == {(1, " ", None): 1}


def test_scan_reports_all_schema_mismatches(spark):
    invalid_df = make_df(spark, "person_id int, level_code string", [])
    with pytest.raises(SchemaMismatch) as exc_info:
        scan_table(spark, invalid_df, LEVELS)
    assert str(exc_info.value) == (
        "study_levels.person_id is int, expected bigint; "
        "study_levels.term_code_eff is absent, expected string"
    )


def test_staged_snapshot_is_hidden_until_published_and_old_versions_are_retained(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), schema=KEY_VALUE_SCHEMA)
    assert collect_row_counts(table.read()) == {}
    first_snapshot = (
        table.head()
        .replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
        .publish(mark=1)
    )
    staged_snapshot = first_snapshot.replace(table.read().withColumn("v", col("v") + 1))
    assert collect_row_counts(table.read()) == {("a", 1): 1}

    staged_snapshot.publish()
    assert collect_row_counts(table.read()) == {("a", 2): 1}
    assert collect_row_counts(table.at(1).read()) == {("a", 1): 1}
    assert table.head().notes == {"mark": 1}
    assert [
        Path(folder).name for folder in table.superseded_folders(1)
    ] == first_snapshot.folders


def test_concurrent_publish_rejects_second_writer(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    first_staged, second_staged = (
        table.head().replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", v)]))
        for v in (1, 2)
    )
    first_staged.publish()
    with pytest.raises(ConcurrentPublishError):
        second_staged.publish()
    assert collect_row_counts(table.read()) == {("a", 1): 1}


def test_partition_values_stay_strings_and_only_replaced_partitions_are_rewritten(
    spark, tmp_path
):
    keys = ["000100", "1e3", "a/b={c}% *", None, "emptied", "changed"]
    table = SnapshotTable(spark, str(tmp_path), partition_by="k")
    first_snapshot = (
        table.head()
        .replace(make_df(spark, KEY_VALUE_SCHEMA, [(k, 1) for k in keys]))
        .publish()
    )
    updates_df = make_df(spark, KEY_VALUE_SCHEMA, [("changed", 2), ("new", 2)])
    second_snapshot = first_snapshot.replace_partitions(
        updates_df, ["emptied", "changed", "new"]
    ).publish()

    assert set(collect_row_counts(table.read())) == {(k, 1) for k in keys[:4]} | {
        ("changed", 2),
        ("new", 2),
    }
    assert second_snapshot.partitions_changed_since(first_snapshot) == [
        "changed",
        "emptied",
        "new",
    ]
    assert set(second_snapshot.read(keys[:4]).inputFiles()) == set(
        first_snapshot.read(keys[:4]).inputFiles()
    )
    assert second_snapshot.read(keys[:4]).count() == 4


def test_report_round_trip_preserves_line_order_across_files_and_splits(
    spark, as_if_large, tmp_path
):
    lines = [f"{n} é𠮷\t\r" if n % 7 else f"{n}  \n\nrest  " for n in range(3_000)]
    df = make_df(spark, "n int, line string", list(enumerate(lines))[::-1])
    path = str(tmp_path / "listing")
    small_splits_conf = {
        "spark.sql.files.maxRecordsPerFile": "200",
        "spark.sql.files.maxPartitionBytes": "1000",
    }
    with settings(spark, small_splits_conf):
        write_report(df.orderBy("n"), path)
        actual = sorted(collect_row_counts(read_report(spark, path)))
    expected = [segment.rstrip(" ") for line in lines for segment in line.split("\n")]
    assert actual == list(enumerate(expected, 1))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        scratch_file = to_local_path(scoped_df.inputFiles()[0])
        assert scratch_file.exists()
        assert to_local_path(get_checkpoint_dir(spark)) in scratch_file.parents
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
