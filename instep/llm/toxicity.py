"""Toxicity scoring with weak supervision.

1. Lexicon and regex labeling functions (LFs) fire or abstain on every document. Any known labels
   are used to induce additional lexicons, which covers languages without a word list.
2. A generative label model estimates the LFs' accuracies and correlations from the counts of
   vote patterns over the whole corpus, and assigns each pattern a posterior label.
3. A logistic regression over words and stems is trained on the posterior labels of a sample. It
   learns terms that no LF covers, and is the only model used for scoring, in one pass without a
   shuffle. Rare LF terms are oversampled, and the sample is reweighted to represent the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
)

from instep.llm.arrays import Ragged
from instep.llm.frames import with_join_hint, hash_sample, unit_hash
from instep.llm.label_model import LabelModel
from instep.llm.lexicons import TermFinder, induce_lexicon, mine_terms, count_term_sets
from instep.llm.linear import predict_probabilities, fit_weights
from instep.llm.text import map_text_blocks
from instep.sources.scratch import materialize


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that fires if a text contains one of its ``terms`` or matches its RE2 ``pattern``."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None


# Common abusive English terms, and stylistic patterns that often accompany abuse in any language.
DEFAULT_LABELING_FUNCTIONS = (
    LabelingFunction(
        "stupidity", ("idiot*", "moron*", "imbecil*", "stupid*", "cretin*", "dumbass*")
    ),
    LabelingFunction(
        "contempt", ("loser", "losers", "pathetic", "worthless", "useless", "jerk")
    ),
    LabelingFunction(
        "disgust", ("scum*", "vermin", "filth*", "disgusting", "trash", "subhuman*")
    ),
    LabelingFunction(
        "profanity", ("fuck*", "shit", "bullshit", "asshole*", "bitch*", "bastard*")
    ),
    LabelingFunction(
        "threats", ("kill you", "kill yourself", "hurt you", "go die", "shut up")
    ),
    LabelingFunction(
        "accusation", pattern=r"(?i)you(?:'re| are) (?:such |just |nothing but )?an? "
    ),
    LabelingFunction("masked_word", pattern=r"[a-z][*#$%]{1,3}[a-z]"),
    LabelingFunction("shouting", pattern=r"[A-Z]{4}[!,. ]+[A-Z]{4}"),
    LabelingFunction("exclaiming", pattern=r"[!?]!"),
)

NUM_INDUCED_LABELING_FUNCTIONS = 8
# Caps the vote patterns collected to the driver at about a million, regardless of corpus size.
MAX_LABELING_FUNCTIONS = 20
# Approximate minimum training examples per LF term. Rarer terms use every text containing them.
TERM_EXAMPLES = 32


class LabelingFunctionSet:
    """A set of labeling functions that are evaluated together."""

    def __init__(self, lfs: Sequence[LabelingFunction]):
        if len(lfs) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"at most {MAX_LABELING_FUNCTIONS} voters fit, induced ones included"
            )
        self.voters = tuple(lfs)
        self.terms = sorted({term for lf in lfs for term in lf.terms})
        self._finder = TermFinder(self.terms)
        self._voters_of_term = np.zeros(len(self.terms), np.int64)
        for i, lf in enumerate(lfs):
            self._voters_of_term[np.isin(self.terms, lf.terms)] |= 1 << i

    def poll(self, texts: list[str]) -> np.ndarray:
        """Return a vote bitmask for each text, with bit ``i`` set if LF ``i`` fires."""
        return self.poll_with_terms(texts)[0]

    def poll_with_terms(self, texts: list[str]) -> tuple[np.ndarray, Ragged]:
        """Return each text's vote bitmask and the indices of the ``terms`` it contains."""
        masks = np.zeros(len(texts), np.int64)
        matches = self._finder.find(texts)
        np.bitwise_or.at(masks, matches.owners(), self._voters_of_term[matches.values])
        text_array = pa.array(texts, pa.large_string())
        for i, lf in enumerate(self.voters):
            if lf.pattern:
                masks[np.asarray(pc.match_substring_regex(text_array, lf.pattern))] |= (
                    1 << i
                )
        return masks, matches

    def votes(self, masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a matrix with one column per LF."""
        return masks[:, None] >> np.arange(len(self.voters)) & 1


def _sample_labels(
    labels: DataFrame, id_column: str, label_column: str, size: int
) -> DataFrame:
    target = (col(label_column).cast("double") > 0).cast("double")
    valid_labels = labels.select(
        col(id_column).alias("id"), target.alias("target")
    ).dropna()
    return materialize(
        hash_sample(valid_labels, "id", size)
        .groupBy("id")
        .agg(avg("target").alias("target"))
    )


def _induce_labeling_functions(
    labelled: DataFrame, lf_set: LabelingFunctionSet
) -> list[LabelingFunction]:
    """Induce lexicon LFs for the toxic examples that contain no term from ``lf_set``."""
    examples = labelled.select("text", "target").distinct()
    num_known = F.size(TermFinder(lf_set.terms).column("text"))
    terms = induce_lexicon(
        materialize(examples.withColumn("known", num_known)).where("known = 0")
    )
    return [
        LabelingFunction(
            f"induced_{i}", tuple(terms[i::NUM_INDUCED_LABELING_FUNCTIONS])
        )
        for i in range(min(len(terms), NUM_INDUCED_LABELING_FUNCTIONS))
    ]


def _apply_labeling_functions(
    corpus: DataFrame, lf_set: LabelingFunctionSet
) -> DataFrame:
    """Evaluate the LFs on every document.

    Returns the vote bitmask (``ballot``), the matched LF ``terms``, the ``target`` and the text
    hash used for sampling (``draw``).
    """

    def compute_votes(texts: list[str]) -> pa.Array:
        masks, matches = lf_set.poll_with_terms(texts)
        return pa.StructArray.from_arrays(
            [masks, matches.to_arrow()], ["ballot", "terms"]
        )

    votes = map_text_blocks(
        compute_votes, "struct<ballot: bigint, terms: array<bigint>>", "text"
    )
    lf_outputs = corpus.select(
        votes.alias("poll"), "target", unit_hash("text").alias("draw")
    )
    return materialize(lf_outputs.select("poll.*", "target", "draw"))


def _fit_label_model(lf_outputs: DataFrame, lf_set: LabelingFunctionSet) -> LabelModel:
    pattern_counts = (
        lf_outputs.groupBy("ballot")
        .agg(
            count_if(col("target").isNull()).alias("unlabelled"),
            coalesce(F.sum(1 - col("target")), lit(0.0)).alias("clean"),
            coalesce(F.sum("target"), lit(0.0)).alias("toxic"),
        )
        .toArrow()
        .sort_by("ballot")
    )
    masks, unlabelled, clean, toxic = (
        column.to_numpy() for column in pattern_counts.columns
    )
    lexicon_idx = [i for i, lf in enumerate(lf_set.voters) if lf.terms]
    return LabelModel.fit(
        lf_set.votes(masks), unlabelled, clean, toxic, trusted=lexicon_idx
    )


def _sample_examples(
    texts: DataFrame,
    lf_outputs: DataFrame,
    lf_set: LabelingFunctionSet,
    base_rate: float,
) -> tuple[DataFrame, dict[str, float]]:
    """Return distinct sampled texts with their sampling ``rate``, and the rates of rare terms.

    Sampling is stratified by term and by whether it is the text's only LF term, since only those
    texts isolate the term's effect.
    """
    strata = ["term", "alone"]
    matches = materialize(
        lf_outputs.select("draw", explode("terms"), F.size("terms") == 1)
        .toDF("draw", *strata)
        .distinct()
    )
    rate = least(TERM_EXAMPLES / count("*"), lit(1.0)).alias("rate")
    rare = materialize(
        matches.groupBy(*strata).agg(rate).where(col("rate") > base_rate)
    )
    is_sampled = col("draw") < col("rate")
    max_rate = F.max("rate").alias("rate")
    oversampled = (
        matches.join(broadcast(rare), strata)
        .where(is_sampled)
        .groupBy("draw")
        .agg(max_rate)
    )
    sample = (
        texts.select("text", unit_hash("text").alias("draw"))
        .dropna()
        .join(broadcast(oversampled), "draw", "left")
        .fillna(base_rate, ["rate"])
        .where(is_sampled)
        .distinct()
    )
    rates = rare.groupBy("term").agg(max_rate).collect()
    return sample, {lf_set.terms[row.term]: row.rate for row in rates}


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the LFs and the label model used to train it."""

    terms: tuple[str, ...]
    weights: np.ndarray
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
        max_examples: int = 8_000,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> ToxicityModel:
        """Train on the texts of ``docs`` and optional 0/1 ``labels`` for a subset of them.

        Votes are counted over all documents. The remaining work is bounded by two hash samples of
        about ``max_examples`` rows each: one of labels, and one of classifier training documents.
        The second is extended by up to about twice ``TERM_EXAMPLES`` texts per LF term, so that
        every term that occurs in the corpus is represented in training.

        Null labels and labels with a null or unknown id are ignored, and conflicting labels for an
        id are averaged. Null texts are dropped, and training examples are deduplicated by text.
        With no training signal, every text scores below 0.5. No other column is read.
        """
        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        if labels is None:
            corpus = texts.dropna(subset="text").withColumn(
                "target", lit(None).cast("double")
            )
        else:
            label_sample = _sample_labels(labels, id_column, label_column, max_examples)
            corpus = texts.dropna(subset="text").join(
                with_join_hint(label_sample), "id", "left"
            )
            lfs = [
                *lfs,
                *_induce_labeling_functions(
                    corpus.dropna(subset="target"), LabelingFunctionSet(lfs)
                ),
            ]
        lf_set = LabelingFunctionSet(lfs)
        lf_outputs = _apply_labeling_functions(corpus, lf_set)
        label_model = _fit_label_model(lf_outputs, lf_set)

        def compute_posterior(block: list[str]) -> pa.Array:
            return pa.array(label_model.posterior(lf_set.votes(lf_set.poll(block))))

        base_rate = min(1.0, max_examples / max(texts.count(), 1))
        sample, rates = _sample_examples(texts, lf_outputs, lf_set, base_rate)
        examples = materialize(
            sample.withColumn(
                "target", map_text_blocks(compute_posterior, "double", "text")
            )
        )
        # Mining compares each term with the overall toxicity rate, so it needs the uniform sample.
        terms = sorted(
            {*lf_set.terms, *mine_terms(examples.where(col("draw") < base_rate))}
        )
        term_sets = count_term_sets(examples, terms, weight=base_rate / col("rate"))
        unit_weights = np.array(
            [base_rate / rates[term] if term in rates else 1.0 for term in terms]
        )
        weights = fit_weights(*term_sets, len(terms), unit_weights)
        return cls(tuple(terms), weights, lf_set.voters, label_model)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text has no terms."""
        finder = TermFinder(self.terms)
        weights = self.weights

        def score_block(texts: list[str]) -> pa.Array:
            return pa.array(predict_probabilities(finder.find(texts), weights))

        return map_text_blocks(score_block, "double", text)
