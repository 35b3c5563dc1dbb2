"""Tests for the corpus pipeline, validating each stage's output against its own input."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from instep.llm.queries import read_table
from instep.sources.scratch import materialize
from tests.llm.corpus import table, with_conflicting_columns
from tests.llm.test_near_duplicates import brute_force_deduplicate

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """Run the pipeline once on sample documents and edge cases, capturing each stage's input."""
    input_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = str(data_root / "sf0.01")
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    clean_docs = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where(
        "lang = 'en'"
    )
    vocabulary = " ".join(sorted(row.text for row in clean_docs.collect())).split()
    rng = Random(0)

    def generate_text(num_words):
        return " ".join(rng.choices(vocabulary, k=num_words))

    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "src0", 0),
        (-3, "αβγ δεζ ηθι κλμ νξο πρσ", None, "src0", 23),
        (-4, generate_text(40_000), None, "src0", None),
        *[(-5, generate_text(200), "en", "src1", None)] * 3,
        (None, generate_text(200), "en", "src1", None),
    ]
    corpus = with_conflicting_columns(
        docs.union(table(spark, DOCUMENT_SCHEMA, edge_case_rows))
    )
    corpus.write.parquet(str(input_dir / "documents.parquet"))
    labels.write.parquet(str(input_dir / "labels.parquet"))

    snapshots = {"labels": labels.toPandas()}

    def capture_stage_input(name, stage):
        def wrapper(spark, docs, sf_dir):
            snapshots[name] = docs.toPandas()
            return stage(spark, docs, sf_dir)

        return name, wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [capture_stage_input(*s) for s in corpus_pipeline.STAGES],
        )
        snapshots["result"] = corpus_pipeline.run(spark, str(input_dir)).toPandas()
    return snapshots


def test_all_stages_except_last_preserve_columns(stages):
    assert len({tuple(stages[name].columns) for name, _ in corpus_pipeline.STAGES}) == 1


def test_filters_drop_low_quality_and_unknown_languages_but_keep_clean_documents(
    stages,
):
    labels = stages["labels"]
    quality_passed_ids = set(stages["language"].doc_id.dropna())
    retention_rates = (
        labels.doc_id.isin(quality_passed_ids).groupby(labels.quality).mean()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.05
    assert {doc_id for doc_id in quality_passed_ids if doc_id < 0} == {-3, -4, -5}
    assert quality_passed_ids - set(stages["near_duplicates"].doc_id) == {-3}


def test_deduplication_keeps_one_document_per_cluster(stages):
    before = stages["near_duplicates"].dropna(subset="doc_id")
    after = stages["mixing"]
    clusters = brute_force_deduplicate(zip(before.doc_id, before.text))
    assert Counter(after.doc_id.dropna()) == Counter(
        n for n, _, is_root in clusters if is_root
    )
    assert after.doc_id.isna().sum() == 1


def test_mixing_downsamples_largest_source_and_packing_covers_remaining_documents(
    stages,
):
    before, after = (
        stages[name].text.str.split().str.len().groupby(stages[name].source).sum()
        for name in ("mixing", "packing")
    )
    assert 0.7 * before.sum() < after.sum() <= 0.8 * before.sum()
    assert after.max() / after.sum() < before.max() / before.sum()
    assert stages["packing"].doc_id.is_unique
    assert set(stages["result"].doc_id.dropna()) == set(
        stages["packing"].doc_id.dropna()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_root, name, stage):
    empty_docs = materialize(table(spark, DOCUMENT_SCHEMA, []))
    assert stage(spark, empty_docs, str(data_root / "sf0.001")).isEmpty()
