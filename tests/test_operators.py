"""Test the generic operators against brute-force results, with and without skew handling."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, lit, when

from instep.operators import bloom, changes, skew
from instep.operators.asof import asof_join, validity_intervals
from instep.operators.checks import Check, split_rejects
from instep.operators.components import connected_components
from instep.operators.diff import missing_rows, stale_rows, table_diff
from instep.operators.ordering import number_rows, systematic_sample, with_previous
from instep.operators.versions import deduplicate_by_key, get_latest_versions
from tests.helpers import collect_row_counts, make_df


def generate_skewed_pairs(seed, num_rows, values=30):
    """Generate (key, value) pairs with many duplicates, skewed toward key 0 and the null key."""
    rng = Random(seed)
    keys = [0] * 10 + [None] * 4 + list(range(1, 17))
    return [
        (rng.choice(keys), rng.choice([None, *range(values)])) for _ in range(num_rows)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = make_df(spark, "k int, a int", generate_skewed_pairs(1, 300))
    lookup_df = make_df(
        spark, "k int, b int", [(0, 1), (0, 2), (None, 3), (5, 4), (99, 5)]
    )
    assert skew.find_hot_keys(df, ["k"]) is not None
    assert collect_row_counts(
        skew.salted_join(df, lookup_df, ["k"], how)
    ) == collect_row_counts(df.join(lookup_df, "k", how))


def test_salted_join_rejects_full_outer_join(spark):
    df = make_df(spark, "k int", [])
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(df, df, ["k"], "full")


def test_many_to_many_join_matches_plain_join(spark, as_if_large):
    left_df = make_df(spark, "k int, a int", generate_skewed_pairs(1, 150))
    right_df = make_df(
        spark, "k int, b int", generate_skewed_pairs(2, 100) + [(3, 3)] * 40
    )
    assert collect_row_counts(
        skew.many_to_many_join(left_df, right_df, ["k"])
    ) == collect_row_counts(left_df.join(right_df, "k"))


def test_hot_key_count_is_bounded_by_partition_count(spark, as_if_large):
    frequent_keys_df = spark.range(5_000).select((col("id") % 100).alias("k"))
    assert skew.find_hot_keys(frequent_keys_df, ["k"]).count() == 8
    assert skew.find_hot_keys(spark.range(5_000), ["id"]) is None


def test_repeat_rows(spark):
    repeat_counts = {"none": 0, "one": 1, "a chunk": 100_000, "several": 250_001}
    repeated_df = skew.repeat_rows(
        make_df(spark, "name string, n bigint", repeat_counts.items()), "n"
    )
    assert dict(repeated_df.groupBy("name").count().collect()) == +Counter(
        repeat_counts
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_asof_join(spark, either_size, how):
    left_rows = generate_skewed_pairs(1, 250)
    right_rows = generate_skewed_pairs(2, 60)
    expected = Counter()
    for key, time in left_rows:
        candidates = [
            t
            for k, t in right_rows
            if None not in (key, time, t) and k == key and t <= time
        ]
        matches = [t for t in candidates if t == max(candidates)] or (
            [None] if how == "left" else []
        )
        expected.update((key, time, t) for t in matches)
    input_dfs = make_df(spark, "k int, t int", left_rows), make_df(
        spark, "k int, since int", right_rows
    )
    assert (
        collect_row_counts(asof_join(*input_dfs, ["k"], "t", "since", how)) == expected
    )


def test_asof_join_forward_fills_across_range_partitions(spark, as_if_large):
    left_df = make_df(spark, "k int, t int", [(0, t) for t in range(400)])
    right_df = make_df(spark, "k int, since int", [(0, 3), (0, 3)])
    joined_df = asof_join(left_df, right_df, ["k"], "t", "since", count_as="copies")
    assert collect_row_counts(joined_df) == {(0, t, 3, 2): 1 for t in range(3, 400)}


def test_asof_join_rejects_ambiguous_columns(spark):
    df = make_df(spark, "k int, t int", [])
    with pytest.raises(ValueError, match="both sides"):
        asof_join(df, df, ["k"], "t", "t")


def test_validity_intervals(spark, either_size):
    rows = generate_skewed_pairs(3, 250)
    non_null_rows = [row for row in rows if None not in row]
    expected = Counter(
        (
            key,
            start,
            min((s for k, s in non_null_rows if k == key and s > start), default=None),
        )
        for key, start in non_null_rows
    )
    assert (
        collect_row_counts(
            validity_intervals(make_df(spark, "k int, s int", rows), ["k"], "s", "e")
        )
        == expected
    )


def test_with_previous(spark, either_size):
    rows = [
        (key, n, value) for n, (key, value) in enumerate(generate_skewed_pairs(4, 300))
    ]
    expected, previous_by_key = set(), {}
    for key, n, value in rows:
        expected.add((n, previous_by_key.get(key)))
        previous_by_key[key] = (n, value)
    reversed_df = make_df(spark, "k int, n int, v int", rows[::-1])
    lagged_df = with_previous(reversed_df, ["k"], ["n"], ["n", "v"])
    assert set(collect_row_counts(lagged_df, "n", "previous")) == expected


def test_number_rows_respects_mixed_sort_directions(spark, either_size):
    rows = generate_skewed_pairs(5, 400, values=3)
    order_by = [asc_nulls_last("k"), desc_nulls_last("v")]
    numbered_df = number_rows(make_df(spark, "k int, v int", rows), order_by)
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1] is None, -(row[1] or 0)))
    assert collect_row_counts(numbered_df) == {
        (n, *row): 1 for n, row in enumerate(rows, 1)
    }


def test_systematic_sample_restarts_in_each_stratum(spark, as_if_large):
    stratum_sizes = {0: 201, 1: 1, None: 100}
    df = make_df(
        spark,
        "k int, v int",
        [(k, v) for k, size in stratum_sizes.items() for v in range(size)],
    )
    assert set(collect_row_counts(systematic_sample(df, ["k"], ["v"], 100))) == {
        (k, v, v + 1, size)
        for k, size in stratum_sizes.items()
        for v in range(0, size, 100)
    }


def test_get_latest_versions(spark):
    rows = [(1, 1, "a"), (1, 3, None), (2, 5, "b"), (2, None, "c"), (None, 9, "d")]
    df = make_df(spark, "k int, n int, v string", rows)
    assert collect_row_counts(get_latest_versions(df, ["k"], "n")) == {
        (1, 3, None, 2): 1,
        (2, 5, "b", 1): 1,
    }
    tied_df = df.union(
        make_df(spark, "k int, n int, v string", [(2, 5, "b"), (2, 5, "e")])
    )
    assert collect_row_counts(
        get_latest_versions(tied_df, ["k"], "n", ties=True).where("k = 2"), "v"
    ) == {
        ("b",): 2,
        ("e",): 1,
    }


def test_deduplicate_by_key_sorts_nulls_last_and_keeps_whole_rows(spark):
    rows = [
        (1, None, "a"),
        (1, 2, "b"),
        (1, 1, "c"),
        (None, None, "d"),
        (None, None, "d"),
    ]
    deduplicated_df = deduplicate_by_key(
        make_df(spark, "k int, n int, v string", rows), ["k"], ["n"]
    )
    assert collect_row_counts(deduplicated_df) == {
        (1, 1, "c", 3): 1,
        (None, None, "d", 2): 1,
    }


def test_diffs_are_distinct_and_null_safe(spark):
    observed_df = make_df(
        spark, "k int, v string", [(1, None), (2, "x"), (2, "x"), (3, "y"), (3, "y")]
    )
    expected_df = make_df(spark, "k int, v string", [(1, None), (2, None), (3, "y")])
    assert collect_row_counts(stale_rows(observed_df, expected_df)) == {(2, "x"): 1}
    assert collect_row_counts(missing_rows(expected_df, observed_df)) == {(2, None): 1}
    assert set(collect_row_counts(table_diff(observed_df, expected_df))) == {
        (2, "x", 2, 0),
        (2, None, 0, 1),
        (3, "y", 2, 1),
    }


def test_ordered_changes_match_sequential_application(spark, either_size):
    rng = Random(6)
    table_rows = [(key, -1) for key in (0, 0, 1, 2, 2, 3, None, 50)]
    requests = [
        (rng.choice(["Insert", "Delete"]), k, n)
        for n, (k, _) in enumerate(generate_skewed_pairs(7, 200))
    ]
    target_df = make_df(spark, "k int, n int", table_rows)
    expected_changes = []
    for action, key, n in requests:
        matches = [row for row in table_rows if key is not None and row[0] == key]
        if (action == "Insert") != bool(matches):
            expected_changes.append((action, key, n))
            table_rows = [row for row in table_rows if row not in matches] + [
                (key, n)
            ] * (not matches)

    requests_df = make_df(spark, "action string, k int, n int", requests[::-1])
    effective_df = changes.effective_changes(target_df, requests_df, ["k"], ["n"])
    assert collect_row_counts(effective_df) == Counter(expected_changes)
    assert collect_row_counts(
        changes.apply_changes(target_df, effective_df, ["k"], ["n"])
    ) == Counter(table_rows)


def test_delete_matching_and_insert_if_absent(spark):
    target_df = make_df(
        spark, "k int, v string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    source_df = make_df(
        spark,
        "k int, v string",
        [(1, "x"), (3, "z"), (3, "y"), (None, "d"), (None, "d")],
    )

    remaining_df, delete_counts_df = changes.delete_matching(
        target_df, source_df, ["k"]
    )
    assert collect_row_counts(remaining_df) == {(2, "c"): 1, (None, "d"): 1}
    assert collect_row_counts(delete_counts_df) == {(1, 2): 1}

    merged_df, inserted_df = changes.insert_if_absent(
        target_df, source_df, ["k"], ["v"]
    )
    assert collect_row_counts(inserted_df) == {(3, "y"): 1, (None, "d"): 2}
    assert collect_row_counts(merged_df) == collect_row_counts(
        target_df
    ) + collect_row_counts(inserted_df)


def test_split_rejects_reports_first_failed_check(spark):
    rows = [
        ("Insert", "a"),
        ("Insert", None),
        ("Delete", "b"),
        ("Delete", "b"),
        ("Update", None),
    ]
    checks = [
        Check("action", "action", allowed=["Insert", "Delete"]),
        Check("null", "code", message="m" * 200),
        Check(
            "unknown",
            "code",
            allowed=make_df(spark, "c string", [("a",), ("a",), (None,)]),
        ),
    ]
    valid_df, rejected_df = split_rejects(
        make_df(spark, "action string, code string", rows), checks
    )
    assert collect_row_counts(valid_df) == {("Insert", "a"): 1}
    assert collect_row_counts(rejected_df, "failed_check", "error") == {
        ("null", " Insert Error: " + "m" * 120): 1,
        ("unknown", " Delete Error: unknown"): 2,
        ("action", None): 1,
    }


def test_connected_components_on_chain_star_and_cycle_graphs(spark, as_if_large):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*chain, *star, *cycle, (5000, 5000), (6000, None)]
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), count("*"))
    )
    assert collect_row_counts(components_df.drop("component")) == {
        (0, 301): 1,
        (1000, 200): 1,
        (2000, 3): 1,
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).withColumn("v", when(col("id") % 7 > 0, lit("x")))
    num_blocks = bloom.required_blocks(50_000)
    bloom_filter = bloom.build_filter(df.where("id < 50000"), df.columns, num_blocks)
    absent_df = bloom.filter_definitely_absent(df, df.columns, bloom_filter, num_blocks)
    min_absent_id, absent_count = absent_df.agg(F.min("id"), count("*")).first()
    assert min_absent_id >= 50_000
    assert absent_count >= 0.999 * 50_000
