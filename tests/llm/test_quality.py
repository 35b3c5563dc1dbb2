"""Tests for importance resampling. Low-quality texts are synthesised by corrupting random prose."""

import math
from random import Random

import pytest

from instep.llm.quality import importance_resample
from tests.helpers import collect_row_counts, get_executed_plan
from tests.llm.corpus import (
    TEXT_SCHEMA,
    generate_sentence,
    table,
    with_conflicting_columns,
    words,
)

LOW_QUALITY_TRANSFORMS = (
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " | ".join(tokens),
    lambda tokens: "%%% ".join(tokens),
    lambda tokens: " ".join(tokens[:1] * len(tokens)),
)


@pytest.fixture(scope="module")
def clean():
    rng = Random(0)
    return [
        (doc_id, generate_sentence(rng, rng.randint(8, 150))) for doc_id in range(400)
    ]


def test_keeps_unlabelled_clean_texts_and_drops_low_quality_texts(spark, clean):
    rng = Random(1)
    low_quality_rows = [
        (1_000 + n, LOW_QUALITY_TRANSFORMS[n % 4](words(rng, 300))) for n in range(60)
    ]
    blank_rows = [(2_000, None), (2_001, ""), (2_002, " \n")]
    corrupt_suffix_row = (
        2_003,
        f"{generate_sentence(rng, 2_000)} {LOW_QUALITY_TRANSFORMS[0](words(rng, 6_000))}",
    )
    expected_rows = [
        *clean,
        clean[0],
        (None, clean[1][1]),
        (3_000, generate_sentence(rng, 100_000)),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            TEXT_SCHEMA,
            [*expected_rows, *low_quality_rows, *blank_rows, corrupt_suffix_row],
        )
    )
    result = importance_resample(docs, docs.where("doc_id < 200 OR doc_id = 3000"))

    expected = collect_row_counts(table(spark, TEXT_SCHEMA, expected_rows), "doc_id")
    assert (
        collect_row_counts(result.sample, "doc_id")
        == collect_row_counts(result.decisions.where("kept"), "doc_id")
        == expected
    )
    assert result.sample.columns == docs.columns
    assert "Exchange" not in get_executed_plan(result.sample.select("doc_id"))
    assert collect_row_counts(result.decisions.where("log_weight IS NULL"), "kept") == {
        (False,): len(blank_rows)
    }


def test_selects_top_k_sample_keys_with_gumbel_noise(spark, clean):
    docs = table(spark, TEXT_SCHEMA, [(n, clean[n % 400][1]) for n in range(4_000)])
    decisions = importance_resample(
        docs, docs.where("doc_id < 50"), k=700, seed=5
    ).decisions.toPandas()
    assert set(decisions.doc_id[decisions.kept]) == set(
        decisions.nlargest(700, "sample_key").doc_id
    )
    noise = decisions.sample_key - decisions.log_weight
    assert (noise.mean(), noise.std()) == pytest.approx(
        (0.5772, math.pi / 6**0.5), abs=0.08
    )


def test_empty_target_keeps_all_documents(spark, clean):
    docs = table(spark, TEXT_SCHEMA, clean[:20])
    assert collect_row_counts(
        importance_resample(docs, docs.limit(0)).sample
    ) == collect_row_counts(docs)


def test_empty_input_returns_no_rows(spark):
    result = importance_resample(
        table(spark, TEXT_SCHEMA, []), table(spark, TEXT_SCHEMA, [])
    )
    assert result.sample.isEmpty() and result.decisions.isEmpty()
