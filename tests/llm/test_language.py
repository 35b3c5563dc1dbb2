"""Tests for language identification, evaluated on held-out text."""

from random import Random

import numpy as np
import pytest

from instep.llm.language import CELLS, LanguageFilters, learn_languages
from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    generate_sentence,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    """Train on three languages with label noise, plus eight tiny ones to use a second bitmask byte."""
    rng = Random(0)
    rows = [
        (generate_sentence(rng, 80, lang), lang)
        for lang in SYLLABLES
        for _ in range(50)
    ]
    rows += [(generate_sentence(rng, 80, "south"), "north")] * 3
    rows += [(chr(0x4E00 + n) * 9, f"tiny{n}") for n in range(8)]
    rows += [
        (None, "north"),
        ("123", "digits"),
        (generate_sentence(rng, 80, "east"), None),
    ]
    return learn_languages(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows))
    )


def collect_predictions(spark, filters, texts):
    predictions_df = table(spark, TEXT_SCHEMA, enumerate(texts)).select(
        "doc_id", filters.predict("text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


def test_identifies_unseen_short_texts(spark, filters):
    rng, languages = Random(1), list(SYLLABLES) * 30
    texts = [generate_sentence(rng, 3, lang).upper() for lang in languages] + [
        chr(0x4E07) * 6
    ]
    assert [lang for lang, _ in collect_predictions(spark, filters, texts)] == [
        *languages,
        "tiny7",
    ]


def test_handles_edge_case_texts(spark, filters):
    rng = Random(2)
    mostly_east = generate_sentence(rng, 40_000, "north") + generate_sentence(
        rng, 160_000, "east"
    )
    texts = [None, "", "1 + 1", "αβγ", mostly_east]
    *non_alphabetic, unknown, long_mixed = collect_predictions(spark, filters, texts)
    assert non_alphabetic == [("und", 0.0)] * 3
    assert unknown == ("north", 0.0)
    assert long_mixed == ("east", pytest.approx(0.78, abs=0.05))


def test_filter_keeps_known_languages_preserving_duplicates_and_columns(spark, filters):
    known_text = generate_sentence(Random(3), 20, "south")
    rows = [
        (1, known_text),
        (1, known_text),
        (None, known_text),
        (2, "αβγ δεζ"),
        (3, None),
    ]
    docs_df = with_conflicting_columns(table(spark, TEXT_SCHEMA, rows))
    assert filters.keep_known(docs_df).columns == docs_df.columns
    assert collect_row_counts(filters.keep_known(docs_df), "doc_id") == {
        (1,): 2,
        (None,): 1,
    }


def test_false_positives_do_not_inflate_saturated_bloom_filter_score():
    random_bits = (np.random.default_rng(0).random((1, CELLS)) < 0.8).astype(np.uint8)
    saturated = LanguageFilters.of(("noise",), random_bits)
    assert saturated.false_positive_rates[0] == pytest.approx(0.8**3, abs=0.01)
    scores, _ = saturated.shares(
        ["".join(Random(0).choices("abcdefghijklmnopqrst", k=5_000))]
    )
    assert scores[0, 0] < 0.05


def test_empty_training_set_predicts_undetermined(spark):
    empty_filters = learn_languages(table(spark, LABELLED_SCHEMA, []))
    assert collect_predictions(spark, empty_filters, ["some words"]) == [("und", 0.0)]
    assert collect_predictions(spark, empty_filters, []) == []
    docs_df = table(spark, TEXT_SCHEMA, [(1, "some words"), (2, "42"), (3, None)])
    assert collect_row_counts(empty_filters.keep_known(docs_df), "doc_id") == {(1,): 1}
