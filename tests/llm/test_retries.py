"""Tests that results are independent of row order, partitioning and task retries."""

from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, when

from instep.llm.embedding_dedup import cluster_embeddings
from instep.llm.language import learn_languages
from instep.llm.mixing import mix_sources
from instep.llm.near_duplicates import near_duplicate_classes
from instep.llm.packing import bucket_sequences
from instep.llm.quality import importance_resample
from instep.llm.queries import document_pieces
from instep.llm.search import quantised_terms, top_k_search
from instep.llm.toxicity import ToxicityModel
from instep.llm.urls import BLOCK, apply_url_rules, rule_table
from tests.helpers import collect_row_counts
from tests.llm.corpus import SYLLABLES, generate_sentence, table
from tests.llm.test_warc import round_trip

CORPUS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, embedding array<double>"
)


def generate_corpus_rows():
    """Generate 60 synthetic documents with embeddings, in groups of three near-duplicates."""
    rng, rows = Random(0), []
    for _ in range(20):
        language = rng.choice(list(SYLLABLES))
        text, vector = generate_sentence(rng, 60, language), [
            rng.gauss() for _ in range(8)
        ]
        for copy_index in range(3):
            noisy_vector = [x + rng.gauss(sigma=0.05) for x in vector]
            rows.append(
                (
                    len(rows),
                    f"{text} {copy_index // 2}",
                    language,
                    rng.choice("aaab"),
                    noisy_vector,
                )
            )
    return rows


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing partition 0's first attempt after it yields its rows."""

    def yield_then_fail(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 0
            and TaskContext.get().attemptNumber() == 0
        ):
            raise InterruptedError("stopped for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def languages(docs):
    return docs.select(
        "doc_id", learn_languages(docs, examples_per_language=8).predict("text")
    )


def quality(docs):
    return importance_resample(docs, docs.where("lang = 'north'"), k=25).decisions


def mixture(docs):
    return mix_sources(docs).schedule.select("doc_id", "epoch", "position")


def vector_classes(docs):
    return cluster_embeddings(docs, block_rows=16, id_column="doc_id")


def neighbours(docs):
    vectors = quantised_terms(docs, scale=1024, id_column="doc_id")
    return top_k_search(vectors, vectors, k=3, shard_postings=200)


def toxicity(docs):
    """Fit and score on synthetic toxic data, created by appending an insult to every fifth text."""
    text = concat("text", when(col("doc_id") % 5 == 0, " idiot").otherwise(""))
    docs = docs.withColumn("text", text)
    return docs.select("doc_id", F.round(ToxicityModel.fit(docs).score("text"), 4))


def to_pages(docs):
    url = format_string("https://%s.example.org/%s/%d", "source", "lang", "doc_id")
    return docs.select("doc_id", url, "text").toDF("page_id", "url", "html")


def url_verdicts(docs):
    rules = rule_table(docs.sparkSession, [(BLOCK, "a.example.org", "/north/")])
    return apply_url_rules(to_pages(docs), rules)


@pytest.mark.parametrize(
    "operator",
    [
        languages,
        quality,
        toxicity,
        url_verdicts,
        near_duplicate_classes,
        mixture,
        vector_classes,
        neighbours,
    ],
)
def test_result_is_independent_of_partitioning_and_task_retries(spark, operator):
    rows = generate_corpus_rows()
    baseline_docs = table(spark, CORPUS_SCHEMA, rows).coalesce(1)
    retried_docs = fail_first_task_attempt(
        table(spark, CORPUS_SCHEMA, rows[::-1]).repartition(3)
    )
    assert collect_row_counts(operator(retried_docs)) == collect_row_counts(
        operator(baseline_docs)
    )


def test_sequence_ids_are_contiguous_and_unique_after_task_retries(spark):
    docs = table(spark, CORPUS_SCHEMA, generate_corpus_rows()).repartition(2)
    packed = bucket_sequences(document_pieces(fail_first_task_attempt(docs)))
    expected_pieces = collect_row_counts(
        document_pieces(docs), "doc_id", "start", "length"
    )
    assert collect_row_counts(packed, "doc_id", "start", "length") == expected_pieces
    assert collect_row_counts(packed, "sequence_id") == {
        (sequence_id,): 1 for sequence_id in range(len(expected_pieces))
    }


def test_pages_are_archived_exactly_once_after_write_task_retries(spark, tmp_path):
    pages = to_pages(table(spark, CORPUS_SCHEMA, generate_corpus_rows())).repartition(2)
    result = round_trip(spark, fail_first_task_attempt(pages), tmp_path)
    assert collect_row_counts(
        result.select("page_id", "url", col("payload").cast("string"))
    ) == collect_row_counts(pages)
    assert collect_row_counts(result, "record_type") == {
        ("response",): 40,
        ("revisit",): 20,
    }
