"""Tests for temperature-based source mixing: exponent selection, token quotas and sampling."""

import math
import re
from random import Random

import pytest

from instep.llm.mixing import choose_exponent, mix_sources
from tests.helpers import collect_row_counts, get_executed_plan
from tests.llm.corpus import table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SIZES = {90_000: 1, 4_000: 2, 500: 4}


def weights(exponent):
    raw_weights = [
        size**exponent for size, count in SIZES.items() for _ in range(count)
    ]
    return [weight / sum(raw_weights) for weight in raw_weights]


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 60 + ["rare"] * 25
    return [
        (n, "word " * rng.randint(1, 20), source) for n, source in enumerate(sources)
    ]


def test_exponent_reaches_target_entropy_unless_capped_by_max_repeats():
    uncapped = weights(
        choose_exponent(SIZES, 100_000, target_entropy=0.9, max_repeats=1_000)
    )
    assert -sum(w * math.log(w) for w in uncapped) == pytest.approx(0.9 * math.log(7))
    capped = weights(choose_exponent(SIZES, 100_000, target_entropy=0.9, max_repeats=3))
    assert capped[-1] * 100_000 / 500 == pytest.approx(3)


@pytest.mark.parametrize(
    ("sizes", "entropy", "expected"),
    [(SIZES, 0.1, 1), (SIZES, 1, 0), ({7: 1}, 1, 1), ({}, 1, 1)],
)
def test_exponent_boundary_values(sizes, entropy, expected):
    assert choose_exponent(sizes, 10, entropy, max_repeats=4) == expected


def test_each_source_fills_quota_with_full_epochs_and_one_partial_epoch(
    spark, rows, either_size
):
    mixture = mix_sources(
        table(spark, DOCUMENT_SCHEMA, rows), max_repeats=3.5, budget_share=0.9
    )
    schedule = mixture.schedule.toPandas().fillna({"source": "none"})
    sources = mixture.sources.fillna("none").collect()
    assert abs(sum(s.quota - 0.9 * s.tokens for s in sources)) <= 2
    assert max(s.quota / s.tokens for s in sources) == pytest.approx(3.5, abs=0.01)
    normaliser = sum(s.tokens**mixture.exponent for s in sources)
    for source in sources:
        sampled = schedule[schedule.source == source.source]
        assert source.weight == pytest.approx(
            source.tokens**mixture.exponent / normaliser
        )
        assert 0 <= source.quota - sampled.tokens.sum() < 20
        full_epochs = source.quota // source.tokens
        assert set(sampled.doc_id.value_counts()) <= {full_epochs, full_epochs + 1}
    assert not schedule.duplicated(["doc_id", "epoch"]).any()
    assert schedule.position.between(0, 1).all()

    rare = schedule[schedule.source == "rare"].sort_values(["position", "doc_id"])
    assert rare.epoch.is_monotonic_increasing
    assert list(rare.doc_id[rare.epoch == 0]) != list(rare.doc_id[rare.epoch == 1])


def test_mixture_is_independent_of_row_order_and_does_not_shuffle_text(spark, rows):
    mixture, reversed_mixture = (
        mix_sources(table(spark, DOCUMENT_SCHEMA, rows[::step])) for step in (1, -1)
    )
    assert collect_row_counts(mixture.schedule) == collect_row_counts(
        reversed_mixture.schedule
    )
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(mixture.documents)
    )


def test_keeps_edge_case_rows_when_no_reweighting_is_needed(spark):
    rows = [(1, None, "a"), (2, "", "a"), *[(3, "x y", "a"), (None, "z", None)] * 2]
    rows += [(4, "long " * 300_000, "b")]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, (5, " ", "no tokens")])
    )
    mixture = mix_sources(docs_df, target_entropy=0)
    assert mixture.documents.columns == docs_df.columns
    assert collect_row_counts(mixture.documents) == collect_row_counts(
        docs_df.where("NOT doc_id <=> 5")
    )
    assert collect_row_counts(
        mixture.schedule.where("doc_id = 4"), "tokens", "epoch"
    ) == {(300_000, 0): 1}


def test_document_exceeding_quota_does_not_exclude_others(spark):
    rows = [(n, "word " * (10_000 if n == 0 else 10), "web") for n in range(100)]
    mixture = mix_sources(table(spark, DOCUMENT_SCHEMA, rows), budget_share=0.5)
    assert collect_row_counts(mixture.documents) == dict.fromkeys(rows[1:], 1)


def test_handles_empty_input_and_rejects_infeasible_budget(spark):
    assert mix_sources(table(spark, DOCUMENT_SCHEMA, [])).schedule.isEmpty()
    with pytest.raises(ValueError, match="budget"):
        mix_sources(table(spark, DOCUMENT_SCHEMA, []), max_repeats=2, budget_share=3)
