"""Which new withdrawals will be revised, and so have their comment rewritten."""

from __future__ import annotations

import logging
import posixpath

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    floor,
    least,
    lit,
    log2,
    min_by,
    signum,
    when,
)

from instep.models import logistic
from instep.models.logistic import ScoringResult
from instep.operators.skew import salted_join
from instep.sources.schemas import PERSON_TERM_KEY
from instep.sources.scratch import materialize, write_table

logger = logging.getLogger(__name__)


def first_versions(withdrawals: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the first version of each withdrawal, with its term dates and a ``revised`` flag."""
    first_versions_df = withdrawals.groupBy(*PERSON_TERM_KEY).agg(
        min_by("eff_date", "seq_no").alias("eff_date"),
        min_by("activity_ts", "seq_no").alias("activity_ts"),
        (count("*") > 1).alias("revised"),
    )
    return salted_join(first_versions_df, terms, ["term_code"])


def _feature_tokens() -> Column:
    """Build tokens for two bucketed features, each with a separate bucket for missing values.

    ``delay`` is the number of days from the effective date to the entry date, in log2 buckets.
    ``week`` is the effective week of the term, estimated from the term end if the start is null.
    """
    eff_date = col("eff_date")
    delay_days = datediff(col("activity_ts").cast("date"), eff_date)
    delay_bucket = signum(delay_days) * least(
        ceil(log2(F.abs(delay_days) + 1)), lit(10)
    )
    term_day = coalesce(
        datediff(eff_date, "start_date"), 90 - datediff("end_date", eff_date)
    )
    week = (
        when(term_day < 0, -1)
        .when(term_day >= 7 * 26, 26)
        .otherwise(floor(term_day / 7))
    )
    return array(
        concat_ws(" ", lit("delay"), delay_bucket.cast("int")),
        concat_ws(" ", lit("week"), week),
    )


def predict_revisions(
    withdrawals: DataFrame, terms: DataFrame, first_scored_term: str, output_dir: str
) -> ScoringResult:
    """Train on terms before ``first_scored_term`` and score withdrawals from that term onward.

    Writes ``model``, ``scores`` and ``quality`` (metrics on the scored terms) under ``output_dir``.
    """
    features_df = materialize(
        first_versions(withdrawals, terms).select(
            *PERSON_TERM_KEY, "revised", _feature_tokens().alias("tokens")
        )
    )
    is_train = col("term_code") < first_scored_term
    train_df = features_df.where(is_train).withColumns(
        {"label": col("revised"), "weight": lit(1)}
    )
    model_path = posixpath.join(output_dir, "model")
    logistic.train(train_df, model_path, size=2**12, penalty=1e-4, iterations=20)

    scores_df = write_table(
        logistic.score(features_df.where(~is_train), model_path),
        posixpath.join(output_dir, "scores"),
    )
    labelled_df = scores_df.withColumn("label", col("revised").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)
    quality_df = labelled_df.agg(
        count("*").alias("withdrawals"),
        lit(auc).alias("area_under_roc"),
        avg("score").alias("mean_score"),
        avg("label").alias("revised_share"),
    )
    quality_df = write_table(quality_df, posixpath.join(output_dir, "quality"))
    logger.info("revision model: %s", quality_df.first().asDict())
    return ScoringResult(scores_df, quality_df)
