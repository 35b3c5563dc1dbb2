"""Classify free-text comments as withdrawal-related or not, using clerk-provided labels."""

from __future__ import annotations

import logging
import posixpath

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from instep.models import logistic
from instep.models.logistic import ScoringResult
from instep.sources.scratch import materialize, write_table

# A text and all its labels go to the holdout set if any of its review IDs is a multiple of this.
HOLDOUT_EVERY = 5

logger = logging.getLogger(__name__)


def with_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens``: unigrams and bigrams of the full ``comment_text``, with numbers set to 0.

    Bigrams help distinguish "withdrew from the term" from "withdrew the appeal".
    """
    normalized_text = regexp_replace(lower("comment_text"), r"\p{N}+", "0")
    words_df = df.withColumn(
        "_words", regexp_extract_all(normalized_text, lit(r"[\p{L}0]+"), 0)
    )
    bigrams_df = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(words_df)
    return bigrams_df.select(*df.columns, concat("_words", "_pairs").alias("tokens"))


def label_counts(labels: DataFrame) -> DataFrame:
    """Count the ``yes`` and ``no`` labels for each comment text and flag the holdout texts."""
    return (
        labels.dropna(subset=["comment_text", "about_withdrawal"])
        .groupBy("comment_text")
        .agg(
            count_if("about_withdrawal").alias("yes"),
            count_if(~col("about_withdrawal")).alias("no"),
            bool_or(col("review_id") % HOLDOUT_EVERY == 0).alias("held_out"),
        )
    )


def classify_comments(
    labels: DataFrame, comments: DataFrame, output_dir: str
) -> ScoringResult:
    """Train a classifier and score each distinct comment text.

    Writes ``model``, ``scores`` and ``quality`` under ``output_dir``. Quality is the accuracy on
    holdout texts that have a majority label.
    """
    counts_df = materialize(label_counts(labels))
    train_df = counts_df.where(~col("held_out")).selectExpr(
        "comment_text", "stack(2, true, yes, false, no) AS (label, weight)"
    )
    model_path = posixpath.join(output_dir, "model")
    logistic.train(
        with_tokens(train_df), model_path, size=2**16, penalty=5e-4, iterations=30
    )

    texts_df = comments.select("comment_text").dropna().distinct()
    scores_df = (
        logistic.score(with_tokens(texts_df), model_path)
        .join(counts_df, "comment_text", "left")
        .select(
            "comment_text",
            col("held_out").eqNullSafe(True).alias("held_out"),
            "score",
            (col("score") >= 0.5).alias("predicted"),
        )
    )
    scores_df = write_table(scores_df, posixpath.join(output_dir, "scores"))

    holdout_df = counts_df.where(col("held_out") & (col("yes") != col("no")))
    is_correct = col("predicted") == (col("yes") > col("no"))
    quality_df = scores_df.join(holdout_df, "comment_text").agg(
        count("*").alias("held_out_texts"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )
    quality_df = write_table(quality_df, posixpath.join(output_dir, "quality"))
    logger.info("comment classifier: %s", quality_df.first().asDict())
    return ScoringResult(scores_df, quality_df)
