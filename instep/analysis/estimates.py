"""Approximate drift metrics from bounded-size sketches, for quick checks between full runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
)

from instep.analysis.drift import compare_comments
from instep.functions.dates import date_text, seconds_between
from instep.operators import bloom
from instep.operators.skew import salted_join
from instep.operators.versions import get_latest_versions
from instep.plans.comments import (
    DEFAULT_SYNC_SPEC,
    build_expected_state,
    build_observed_state,
    with_payload,
)
from instep.plans.reconcile import group_verdicts
from instep.sources.schemas import PERSON_TERM_KEY
from instep.sources.snapshots import Snapshot, SnapshotTable

# 2^14 registers: 8 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Number of top-k counters. Keeps each text's count error below 0.05% of the total row count.
TRACKED_TEXTS = 6_000

_SKETCH_SHARDS = 64


def drifting_person_sketches(withdrawals: DataFrame, comments: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` per term of the persons whose comments are out of sync."""
    return (
        group_verdicts(withdrawals, comments, DEFAULT_SYNC_SPEC)
        .where(col("stale") | col("needed"))
        .groupBy("term_code")
        .agg(hll_sketch_agg("person_id", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_drifting_persons(sketches: DataFrame) -> DataFrame:
    """Estimate distinct persons by term, year and overall. Filter ``sketches`` to select terms."""
    person_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("persons")

    def aggregate_by(grain: str, period: Column) -> DataFrame:
        return sketches.groupBy(lit(grain).alias("grain"), period.alias("period")).agg(
            person_count
        )

    overall = sketches.agg(
        lit("all").alias("grain"), lit("all").alias("period"), person_count
    )
    term = col("term_code")
    return (
        aggregate_by("term", term)
        .union(aggregate_by("year", substring(term, 1, 4)))
        .union(overall)
    )


def comment_lag_quantiles(withdrawals: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimate per-term quantiles of the seconds from withdrawal entry to first correct comment."""
    latest_withdrawals = (
        get_latest_versions(withdrawals, PERSON_TERM_KEY, "seq_no")
        .dropna(subset=["activity_ts"])
        .select(
            *PERSON_TERM_KEY,
            date_text(col("eff_date")).alias("due"),
            col("activity_ts").alias("entered_ts"),
        )
    )
    lag = floor(seconds_between(F.min("entered_ts"), F.min("activity_ts"))).cast(
        "bigint"
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        salted_join(with_payload(comments), latest_withdrawals, PERSON_TERM_KEY)
        .where(col("payload").eqNullSafe(col("due")))
        .groupBy(*PERSON_TERM_KEY)
        .agg(lag.alias("lag"))
        .groupBy("term_code")
        .agg(
            count("*").alias("lags"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def frequent_stale_texts(
    withdrawals: DataFrame, comments: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return payloads found in at least ``min_share`` of stale comments, with ``estimated_rows``.

    Uses frequent-items sketches instead of counting every distinct text. To avoid false negatives,
    payloads below the threshold but within the sketch's error bound are also reported.
    """
    threshold = min_share - 3 / TRACKED_TEXTS
    if threshold < 3 / TRACKED_TEXTS:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    stale = (
        compare_comments(withdrawals, comments)
        .where("is_stale")
        .dropna(subset=["payload"])
    )
    shards = stale.groupBy(spark_partition_id() % _SKETCH_SHARDS).agg(
        expr(f"approx_top_k_accumulate(payload, {TRACKED_TEXTS})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant key to exclude empty partitions, which the sketch merge cannot handle.
    merged = shards.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_TEXTS})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged.select(
            "rows", inline(expr(f"approx_top_k_estimate(sketch, {int(2 / threshold)})"))
        )
        .where(col("count") >= threshold * col("rows"))
        .select(col("item").alias("payload"), col("count").alias("estimated_rows"))
    )


def publish_comment_summary(comments: DataFrame, table: SnapshotTable) -> Snapshot:
    """Publish a Bloom filter of the observed comment state, using about three bytes per comment."""
    observed = build_observed_state(comments)
    num_blocks = bloom.required_blocks(comments.count())
    bloom_filter = bloom.build_filter(observed, observed.columns, num_blocks)
    return table.head().replace(bloom_filter).publish(blocks=num_blocks)


def find_definitely_missing(
    withdrawals: DataFrame, bloom_snapshot: Snapshot
) -> DataFrame:
    """Find withdrawals that definitely have no correct comment, using only the Bloom filter."""
    expected = build_expected_state(withdrawals)
    return bloom.filter_definitely_absent(
        expected,
        expected.columns,
        bloom_snapshot.read(),
        bloom_snapshot.notes["blocks"],
    )
