"""Test scalability: predicate pushdown, shuffle counts, partition balance and task retries."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from instep.operators.asof import asof_join
from instep.operators.changes import apply_changes, effective_changes
from instep.operators.ordering import number_rows, systematic_sample, with_previous
from instep.operators.sizes import TASK_BYTES_SETTING, shuffle_partitions, stored_bytes
from instep.operators.skew import (
    PIECE_ROWS_SETTING,
    ROW_WEIGHT,
    find_hot_keys,
    prefilter_by_join_keys,
    repeat_rows,
    salted_join,
)
from instep.plans.comments import DEFAULT_SYNC_SPEC, delete_candidates, plan_sync
from instep.plans.reconcile import SyncSpec, group_verdicts, reconcile
from instep.plans.reports import build_error_report, render_sorted_lines
from instep.queries import analysis, maintenance, reports, runs, steps
from instep.queries.common import read_sync_inputs
from instep.sources.listing import write_report
from instep.sources.schemas import (
    COMMENTS,
    SYNC_INPUTS,
    TIMED_WITHDRAWALS,
    WITHDRAWALS,
    TableSchema,
)
from instep.sources.scratch import write_table
from instep.sources.splits import rebalance_input_splits
from instep.sources.tables import Tables
from instep.streaming.feeds import FeedJob, read_feed
from tests.event_log import recording
from tests.helpers import (
    EARLIER_TIMESTAMP,
    MARCH,
    RUN,
    SAYS_APRIL,
    collect_row_counts,
    run_reference_sql,
    comment,
    get_executed_plan,
    make_df,
    settings,
    write_rows,
)

NUM_ROWS = 240_000
NUM_STUDENTS = 20_000


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame with a third of its rows on key 0; 32 even partitions hold ~3% each."""
    with settings(
        spark, {"spark.sql.shuffle.partitions": "32", PIECE_ROWS_SETTING: "500"}
    ):
        key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 10_000)
        yield spark.range(NUM_ROWS, numPartitions=8).select(
            key.alias("k"), col("id").alias("t")
        )


@pytest.fixture
def executions_of(spark, odd_dir, as_if_large, tmp_path):
    """Return a function that runs a query with large-table settings and returns its event log."""

    def run_query(query):
        with recording(spark, tmp_path) as log:
            query(spark, odd_dir).collect()
        return log

    return run_query


def get_max_partition_share(df, group_col=None):
    """Return the fraction of rows in the largest partition, or ``group_col`` group if given."""
    group_col = spark_partition_id() if group_col is None else group_col
    grouped = df.select(
        group_col.alias("unit"), F.hash(*df.columns).alias("used")
    ).groupBy("unit")
    counts = [row[1] for row in grouped.agg(count("*"), F.max("used")).collect()]
    return max(counts) / sum(counts)


def test_salted_join_balances_hot_key_with_duplicate_rows(skewed):
    keys_df = skewed.select("k")
    key_counts_df = skewed.groupBy("k").count()
    assert get_max_partition_share(keys_df.join(key_counts_df, "k")) > 0.33
    assert get_max_partition_share(salted_join(keys_df, key_counts_df, ["k"])) < 0.12


def test_windows_and_asof_joins_balance_hot_key(skewed):
    assert get_max_partition_share(with_previous(skewed, ["k"], ["t"], ["t"])) < 0.12
    right_df = skewed.where(col("t") < 10_000).withColumnRenamed("t", "since")
    assert (
        get_max_partition_share(asof_join(skewed, right_df, ["k"], "t", "since")) < 0.12
    )


def test_number_rows_balances_duplicate_rows(skewed):
    numbered_df = number_rows(skewed.select("k"), ["k"])
    assert get_max_partition_share(numbered_df, input_file_name()) < 0.12
    assert collect_row_counts(
        numbered_df.agg(count_distinct("position"), F.max("position"))
    ) == {(NUM_ROWS, NUM_ROWS): 1}


def test_systematic_sample_with_few_strata_shuffles_only_to_sort(spark, tmp_path):
    df = spark.range(NUM_ROWS).selectExpr("id % 3 AS k", "id")
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "40k"}
    with settings(spark, broadcast_conf), recording(spark, tmp_path) as log:
        sample = collect_row_counts(systematic_sample(df, ["k"], ["id"], 1000))
    stratum_size = NUM_ROWS // 3
    expected_rows = (
        (k, 3 * n + k, n + 1, stratum_size)
        for k in range(3)
        for n in range(0, stratum_size, 1000)
    )
    assert sample == Counter(expected_rows)
    assert log.rows_shuffled < 1.1 * NUM_ROWS


def test_repeat_rows_distributes_large_repeat_count_across_tasks(spark, skewed):
    assert (
        get_max_partition_share(
            repeat_rows(spark.range(1).withColumn("n", lit(10**7)), "n")
        )
        < 0.12
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        df = skewed.withColumn("k", least("k", lit(1)))
        written_df = write_table(df, str(tmp_path / "table"), partition_by="k")
    assert get_max_partition_share(written_df, input_file_name()) < 0.12


def test_streaming_writes_use_adaptive_execution(spark, odd_dir, tmp_path):
    class PlanCaptureJob(FeedJob):
        def store(self, batch_df, batch_id):
            self.plan = get_executed_plan(batch_df.hint("rebalance", "term_code"))

        def result(self):
            return self.plan

    feed = read_feed(spark, f"{odd_dir}/withdrawals.parquet", WITHDRAWALS)
    assert (
        "AdaptiveSparkPlan" in PlanCaptureJob(feed, str(tmp_path)).catch_up().result()
    )


def test_group_verdicts_uses_one_shuffle_with_pushdown_and_column_pruning(
    spark, odd_dir
):
    inputs = read_sync_inputs(spark, odd_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            group_verdicts(inputs.withdrawals, inputs.comments, DEFAULT_SYNC_SPEC)
        )
        out_of_scope_plan = get_executed_plan(inputs.untouched)
    assert plan.count("Exchange") == 1
    assert plan.count("GreaterThanOrEqual(term_code,201240)") == 2
    assert "user_id" not in plan
    assert "SortAggregate" not in plan
    assert "LessThan(term_code,201240)" in out_of_scope_plan


def test_small_change_set_does_not_shuffle_target(spark, odd_dir):
    plan = get_executed_plan(plan_sync(read_sync_inputs(spark, odd_dir), RUN).kept)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        steps.reconcile,
        steps.delete_candidates,
        steps.insert_candidates,
        steps.resolve_run_params,
        steps.asof_join_events,
        analysis.stale_causes_by_user,
        analysis.match_duplicate_persons,
        maintenance.repair_wrong_levels,
    ],
)
def test_query_avoids_cross_joins_single_partition_bottlenecks_and_python_udfs(
    executions_of, query
):
    log = executions_of(query)
    node_names = " ".join(node["nodeName"] for node in log.nodes)
    assert not re.search("Cartesian|NestedLoop|Python|InPandas", node_names)
    for stage in log.shuffled("SinglePartition"):
        assert any(
            "(keys=[], functions=[partial_" in node["simpleString"] for node in stage
        )


def test_large_update_scans_comments_twice_and_shuffles_full_rows_once(executions_of):
    log = executions_of(runs.sync_update_run)
    in_scope_scans = [
        s for s in log.scans("transcript_comments") if "Greater" in s["PushedFilters"]
    ]
    assert len(in_scope_scans) == 2
    shuffle_metadata = [
        node["metadata"] for stage in log.shuffled("hashpartitioning") for node in stage
    ]
    assert (
        sum(
            "user_id" in scan["ReadSchema"]
            for scan in shuffle_metadata
            if scan in in_scope_scans
        )
        == 1
    )


def test_incremental_run_pushes_down_affected_term_filters(executions_of):
    log = executions_of(runs.sync_incremental_run)
    for table, expected_scans in (("withdrawals", 2), ("transcript_comments", 4)):
        filters = [scan["PushedFilters"] for scan in log.scans(table)]
        assert len(filters) == expected_scans
        assert all(
            re.search(r"In\(term_code|GreaterThan\(activity_ts", f) for f in filters
        )


def test_asof_join_with_hot_keys_scans_each_input_three_times(executions_of):
    log = executions_of(steps.asof_join)
    assert (len(log.scans("withdrawals")), len(log.scans("study_levels"))) == (3, 3)


def test_get_delete_candidates_balances_person_with_many_identities(spark, skewed):
    null_columns = {
        column: lit(None).cast("string") for column in ("first_name", "change_ind")
    }
    identities_df = skewed.where("t < 30000").selectExpr(
        "k AS person_id", "string(t) AS external_id", "'doe' AS last_name"
    )
    identities_df = identities_df.withColumns(null_columns)
    comments_df = make_df(
        spark, COMMENTS, [comment("Note", person_id) for person_id in range(500)]
    )
    candidates_df = delete_candidates(
        make_df(spark, WITHDRAWALS, []), comments_df, identities_df
    )
    assert get_max_partition_share(candidates_df) < 0.2


def test_task_retries_do_not_drop_or_duplicate_rows(spark, as_if_large):
    def fail_on_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2:
            raise OSError("lost for the test")

    df = spark.range(2_000, numPartitions=4).select((col("id") % 2).alias("k"), "id")
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    assert collect_row_counts(number_rows(flaky_df, ["id"]).drop("k")) == {
        (n + 1, n): 1 for n in range(2_000)
    }
    lookup_df = df.groupBy("k").count()
    assert collect_row_counts(
        salted_join(flaky_df, lookup_df, ["k"])
    ) == collect_row_counts(df.join(lookup_df, "k"))


def test_prefilter_does_not_broadcast_keys_of_large_table(spark, tmp_path):
    null_columns = {f"blank_{n}": lit(None).cast("string") for n in range(8)}
    right_df = write_table(
        spark.range(NUM_ROWS).withColumns(null_columns), str(tmp_path / "partner")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        filtered_df = prefilter_by_join_keys(spark.range(NUM_ROWS), right_df, ["id"])
        assert "Broadcast" not in get_executed_plan(filtered_df.groupBy().count())


def test_task_size_stays_bounded_as_input_grows(spark, tmp_path):
    def measure_max_task_rows(num_rows):
        session = spark.newSession()
        path = str(tmp_path / str(num_rows))
        session.conf.set(TASK_BYTES_SETTING, "30000")
        session.range(num_rows).select(xxhash64("id").alias("person_id")).write.parquet(
            path
        )
        persons_df = Tables.of(session, persons=path).read(
            TableSchema("persons", {"person_id": "bigint"})
        )
        return num_rows * get_max_partition_share(persons_df.distinct())

    assert measure_max_task_rows(NUM_ROWS) < 1.5 * measure_max_task_rows(NUM_ROWS // 6)


def measure_max_partition_growth(spark, base_dir, conf):
    """Return the growth factor of the largest shuffle partition when the input grows sixfold."""
    max_partition_rows = []
    for num_rows in (NUM_ROWS // 6, NUM_ROWS):
        session = spark.newSession()
        path = str(base_dir / str(num_rows))
        with settings(session, {TASK_BYTES_SETTING: "30000", **conf}):
            session.range(num_rows).select(xxhash64("id").alias("k")).write.parquet(
                path
            )
            keys_df = Tables.of(session, keys=path).read(
                TableSchema("keys", {"k": "bigint"})
            )
            max_partition_rows.append(
                num_rows * get_max_partition_share(keys_df.distinct())
            )
    return max_partition_rows[1] / max_partition_rows[0]


def test_low_initial_partition_count_scales_with_input(spark, tmp_path):
    conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4",
    }
    assert measure_max_partition_growth(spark, tmp_path, conf) < 1.5


@pytest.mark.parametrize(
    "switch",
    ["spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled"],
)
def test_task_size_stays_bounded_without_partition_coalescing(spark, tmp_path, switch):
    assert measure_max_partition_growth(spark, tmp_path, {switch: "false"}) < 1.5


def test_batch_above_broadcast_threshold_avoids_full_target_shuffle(spark, tmp_path):
    target_df = spark.range(NUM_ROWS).toDF("k")
    deletes_df = spark.range(0, NUM_ROWS, 20).selectExpr(
        "id AS k", "'Delete' AS action", "id AS t"
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "40k"}
    with settings(spark, broadcast_conf), recording(spark, tmp_path) as log:
        effective_df = effective_changes(target_df, deletes_df, ["k"], ["t"])
        effective_df = write_table(effective_df, str(tmp_path / "log"))
        remaining_df = apply_changes(target_df, effective_df, ["k"], ["t"])
        counts = collect_row_counts(
            remaining_df.agg(count("*"), count_if(col("k") % 20 == 0))
        )
    assert counts == {(NUM_ROWS - NUM_ROWS // 20, 0): 1}
    assert log.rows_shuffled < NUM_ROWS


def test_detail_report_selects_and_joins_names_in_one_shuffle(executions_of):
    stages = executions_of(reports.detail_report).shuffled("hashpartitioning")
    stage_plans = (" ".join(node["simpleString"] for node in stage) for stage in stages)
    assert sum("external_id" in plan for plan in stage_plans) == 1


def test_deleted_rows_are_counted_without_second_shuffle(spark, skewed, tmp_path):
    target_df = skewed.selectExpr("k", "string(t % 7) AS text")
    source_df = spark.range(1).selectExpr("-1L AS k", "1 AS version", "'new' AS value")
    spec = SyncSpec(("k",), "version", "value", "text", ("k", "text"), whole_group=True)
    deletes_df = reconcile(source_df, target_df, spec, rewriting=True).ledger.deletes
    with recording(spark, tmp_path) as log:
        actual = collect_row_counts(deletes_df, "k", "text", "copies")
    assert actual == collect_row_counts(target_df.groupBy("k", "text").count())
    assert log.rows_shuffled < len(actual) / 10


def test_find_hot_keys_avoids_shuffling_preaggregated_input(spark, tmp_path):
    weight = when(col("id") == 7, 10**6).otherwise(1)
    weighted_df = spark.range(NUM_ROWS).withColumn(ROW_WEIGHT, weight)
    with settings(spark, {PIECE_ROWS_SETTING: "10000"}), recording(
        spark, tmp_path
    ) as log:
        hot_keys_df = find_hot_keys(weighted_df, ["id"])
    assert [key.id for key, _ in hot_keys_df.collect()] == [7]
    assert log.rows_shuffled < NUM_ROWS / 100


@pytest.mark.parametrize(
    "query",
    [
        reports.order_changes,
        runs.sync_audit_run,
        reports.write_report,
        steps.change_log,
        reports.change_review_sample,
        reports.control_report,
        reports.control_totals,
    ],
)
def test_shuffle_partitions_scale_with_input_without_changing_results(
    spark, odd_dir, query
):
    session = spark.newSession()
    inputs = read_sync_inputs(spark, odd_dir)
    tables = (inputs.withdrawals, inputs.comments, inputs.identities, inputs.levels)
    session.conf.set(TASK_BYTES_SETTING, str(sum(map(stored_bytes, tables)) // 10))
    columns, expected_rows = run_reference_sql(query.__name__, odd_dir)
    assert collect_row_counts(query(session, odd_dir), *columns) == Counter(
        expected_rows
    )
    assert shuffle_partitions(session) > 10


@pytest.fixture(scope="module")
def outdated_dir(tmp_path_factory):
    """Write synthetic audit-run inputs with one withdrawal and one stale comment per student."""
    data_dir = tmp_path_factory.mktemp("outdated")
    person_ids = range(NUM_STUDENTS)
    rows_by_table = {
        "withdrawals": [
            (person_id, "201510", 1, MARCH, EARLIER_TIMESTAMP)
            for person_id in person_ids
        ],
        "transcript_comments": [
            comment(SAYS_APRIL, person_id) for person_id in person_ids
        ],
        "identities": [
            (person_id, f"S{person_id}", "doe", "jane", None)
            for person_id in person_ids
        ],
        "study_levels": [(person_id, "201010", "UG") for person_id in person_ids],
        "run_params": [("SYNC", 8, "01", "A")],
        "param_defs": [("SYNC", "01", "Run mode")],
    }
    for schema in (TIMED_WITHDRAWALS, *SYNC_INPUTS[1:]):
        write_rows(
            data_dir / f"{schema.name}.parquet", schema, rows_by_table[schema.name]
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        runs.sync_audit_run,
        reports.write_report,
        steps.change_log,
        reports.control_report,
    ],
)
def test_task_size_stays_bounded_with_large_partition_size_settings(
    spark, outdated_dir, tmp_path, query
):
    session = spark.newSession()
    conf = {
        TASK_BYTES_SETTING: "50000",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(session, conf), recording(session, tmp_path) as log:
        columns, expected_rows = run_reference_sql(query.__name__, outdated_dir)
        assert collect_row_counts(query(session, outdated_dir), *columns) == Counter(
            expected_rows
        )
    assert 0 < log.most_rows_fetched < NUM_STUDENTS / 2


@pytest.mark.parametrize(
    "query",
    [
        reports.write_report,
        steps.change_log,
        reports.control_report,
    ],
)
def test_large_row_group_is_aggregated_by_multiple_tasks(
    spark, outdated_dir, tmp_path, query
):
    session = spark.newSession()
    conf = {
        TASK_BYTES_SETTING: "100000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(session, conf), recording(session, tmp_path) as log:
        columns, expected_rows = run_reference_sql(query.__name__, outdated_dir)
        assert collect_row_counts(query(session, outdated_dir), *columns) == Counter(
            expected_rows
        )
    assert 0 < log.most_rows_sent < NUM_STUDENTS / 2


def test_rebalance_input_splits_rewrites_only_unsplittable_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "50000")
    session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    df = session.range(NUM_STUDENTS).selectExpr("nullif(id % 15000, 1) AS k")
    multi_file_df = write_table(df.repartition(10), str(tmp_path / "fine"))
    single_file_df = write_table(df.coalesce(1), str(tmp_path / "coarse"))
    filtered_dfs = [
        table.where("k IS DISTINCT FROM 2") for table in (multi_file_df, single_file_df)
    ]
    with recording(session, tmp_path) as log:
        unchanged_df, rebalanced_df = rebalance_input_splits(
            filtered_dfs, [multi_file_df, single_file_df]
        )
    assert unchanged_df is filtered_dfs[0]
    assert [scan["ReadSchema"] for scan in log.scans("/fine")] == ["struct<>"]
    assert collect_row_counts(rebalanced_df) == collect_row_counts(filtered_dfs[1])
    assert get_max_partition_share(rebalanced_df) < 0.12


@pytest.mark.parametrize(
    "given, expected",
    [(("1g", "64MB"), ("50000", "25000")), (("40k", "20k"), ("40k", "20k"))],
)
def test_partition_size_settings_are_capped_by_task_size(
    spark, outdated_dir, given, expected
):
    session = spark.newSession()
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    with settings(
        session,
        {TASK_BYTES_SETTING: "50000", **dict(zip(conf_keys, given, strict=True))},
    ):
        read_sync_inputs(session, outdated_dir)
        assert tuple(map(session.conf.get, conf_keys)) == expected


def test_duplicate_error_lines_are_sorted_by_multiple_tasks(spark, skewed, tmp_path):
    failures_df = skewed.union(skewed).selectExpr(
        "'Insert' AS action",
        "lpad(k, 4, '0') AS display_name",
        "k AS person_id",
        *(
            f"'x' AS {c}"
            for c in ("term_code", "level_code", "comment_text", "external_id")
        ),
        "'refused' AS error",
    )
    totals_df = spark.range(1).select(lit(2 * NUM_ROWS).alias("errors"))
    report_dir = tmp_path / "listing"
    with recording(spark, tmp_path) as log:
        write_report(
            render_sorted_lines(build_error_report(failures_df, totals_df)),
            str(report_dir),
        )
    parts = [
        part.read_text().splitlines() for part in sorted(report_dir.glob("part-*"))
    ]
    title, *body, separator = (line for part in parts for line in part)
    assert title.startswith("The following records") and set(separator) == {"-"}
    assert body == sorted(body)
    failure_counts = dict(failures_df.groupBy("display_name").count().collect())
    assert Counter(line.split()[1] for line in body) == failure_counts
    assert log.most_rows_fetched < 0.12 * len(body)
