"""Tests for weak supervision. Toxic texts are synthetic: random prose with a few terms injected."""

from random import Random

import numpy as np
import pytest

from instep.llm.arrays import Ragged
from instep.llm.label_model import LabelModel
from instep.llm.lexicons import TermFinder
from instep.llm.linear import predict_probabilities, fit_weights
from instep.llm.toxicity import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunctionSet,
    ToxicityModel,
)
from tests.llm.corpus import (
    TEXT_SCHEMA,
    generate_sentence,
    table,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def scores(spark, model, texts):
    docs = table(spark, TEXT_SCHEMA, enumerate(texts))
    return [
        score
        for _, score in sorted(docs.select("doc_id", model.score("text")).collect())
    ]


def test_terms_match_whole_words_stems_and_phrases():
    finder = TermFinder(["rat", "vil*", "go away"])
    matches = finder.find(
        ["A RAT, a rat!", "rate evil", "", "vile: go away", "go", "away"]
    )
    assert [matches[row].tolist() for row in range(6)] == [[0], [], [], [1, 2], [], []]


def test_lexicon_and_pattern_labeling_functions_flag_toxic_text():
    labeling_functions = LabelingFunctionSet(DEFAULT_LABELING_FUNCTIONS)
    toxic_votes, clean_votes = labeling_functions.votes(
        labeling_functions.poll(["You are such a moron!!", "A calm remark."])
    )
    names = {
        lf.name for lf, vote in zip(DEFAULT_LABELING_FUNCTIONS, toxic_votes) if vote
    }
    assert names == {"stupidity", "accusation", "exclaiming"}
    assert not clean_votes.any()


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(50_000) < 0.2
    accurate_votes = rng.random((4, len(labels))) < np.where(labels, 0.6, 0.002)
    noise = rng.random(len(labels)) < 0.15
    votes = np.vstack([accurate_votes, noise, noise, noise]).T.astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, 0 * counts, 0 * counts, trusted=range(4))

    assert model.accuracies == pytest.approx(
        [labels[v > 0].mean() for v in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.99 > 0.05 > abs(model.correlations[0, 4])
    noise_posterior, accurate_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1, 1], [1, 0, 0, 0, 0, 0, 0]])
    )
    assert noise_posterior < 0.05 and accurate_posterior > 0.8


def test_known_labels_override_inaccurate_trusted_labeling_function():
    patterns = np.array([[0, 0], [1, 0], [0, 1]])
    unlabelled, negative, positive = np.array(
        [[90_000, 5_000, 5_000], [180, 0, 10], [0, 10, 0]]
    )
    model = LabelModel.fit(patterns, unlabelled, negative, positive)
    assert model.posterior(patterns) == pytest.approx([0, 1, 0], abs=0.02)


def test_linear_model_reproduces_soft_labels():
    feature_sets = Ragged(np.array([0, 1]), np.array([0, 0, 1, 2]))
    counts = np.full(3, 1_000)
    weights = fit_weights(
        feature_sets, counts, counts * np.array([0.02, 0.9, 0.4]), features=2
    )
    assert predict_probabilities(feature_sets, weights) == pytest.approx(
        [0.02, 0.9, 0.4], abs=0.01
    )


def test_learns_out_of_lexicon_stem_from_labels_with_edge_case_rows(spark):
    rng = Random(0)
    term_generators = {0: lambda: "stupid", 1: lambda: f"grzz{words(rng, 1)[0]}"}
    rows = [
        (n, f"{generate_sentence(rng, 40)} {term_generators.get(n % 10, str)()}")
        for n in range(600)
    ]
    labels = [(n, int(n % 10 < 2)) for n in range(300)]
    labels += [(None, 1), (5, None), (9_999, 1), *labels[:20]]
    docs = table(
        spark, TEXT_SCHEMA, [*rows, *rows[:20], (700, None), (None, ""), (701, "")]
    )
    model = ToxicityModel.fit(
        with_conflicting_columns(docs), table(spark, LABEL_SCHEMA, labels)
    )

    long_text = generate_sentence(rng, 150_000)
    toxic = ["Ka GRZZUNSEEN lo", "so stupid", f"{long_text} grzzka"]
    clean = [None, "", long_text, *(generate_sentence(rng, 60) for _ in range(50))]
    predictions = scores(spark, model, toxic + clean)
    assert [score >= 0.5 for score in predictions] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert 0 <= min(predictions) <= max(predictions) <= 1


def test_learns_words_cooccurring_with_toxic_terms_without_labels(spark):
    rng = Random(1)
    rows = [
        (n, generate_sentence(rng, 40) + " idiot blorfing" * (n % 8 == 0))
        for n in range(400)
    ]
    model = ToxicityModel.fit(table(spark, TEXT_SCHEMA, rows))
    out_of_lexicon_score, clean_score = scores(
        spark, model, ["what blorfing", generate_sentence(rng, 40)]
    )
    assert out_of_lexicon_score > 0.5 > clean_score


def test_learns_rare_terms_missed_by_uniform_sampling(spark):
    rng = Random(2)
    texts = [
        generate_sentence(rng, 20) + " idiot" * (n % 10 == 0) for n in range(5_000)
    ]
    # Synthetic threats: one occurs once, the other only in duplicates of a single text.
    unique_text, duplicated_text = (
        f"{generate_sentence(rng, 20)} {threat}"
        for threat in ("kill yourself", "go die")
    )
    docs = table(
        spark, TEXT_SCHEMA, enumerate([*texts, unique_text, *[duplicated_text] * 500])
    )
    model = ToxicityModel.fit(docs, max_examples=200)
    predictions = scores(
        spark,
        model,
        [unique_text, duplicated_text, "idiot", "", generate_sentence(rng, 20)],
    )
    assert [score >= 0.5 for score in predictions] == [True, True, True, False, False]


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    model = ToxicityModel.fit(
        table(spark, TEXT_SCHEMA, []), table(spark, LABEL_SCHEMA, [])
    )
    assert max(scores(spark, model, ["stupid", None])) < 0.5
    assert scores(spark, model, []) == []
