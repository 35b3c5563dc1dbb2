"""Tests for the built-in queries on sample tables against SQL, brute force or held-out labels."""

import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pandas as pd
import pytest

from instep.llm import queries
from instep.session import run_concurrently
from tests.helpers import collect_row_counts
from tests.llm.test_embedding_dedup import generate_clustered_vectors
from tests.llm.test_near_duplicates import brute_force_deduplicate

REFERENCE_SQL_BY_QUERY = {
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.embedding_duplicates: queries.EMBEDDING_DUPLICATES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}
SCALE_FACTOR_BY_QUERY = {
    queries.document_languages: "sf0.1",
    queries.document_toxicity: "sf0.1",
    queries.document_quality: "sf0.1",
    queries.document_duplicates: "sf0.01",
    queries.packed_sequences: "sf0.001",
    queries.source_mixture: "sf0.001",
}


@pytest.fixture(scope="module")
def roughened(data_root, tmp_path_factory):
    """Write the sample vectors and pages with duplicates, near-duplicates and nulls added."""
    data_dir = tmp_path_factory.mktemp("roughened")
    sample_vectors = pd.read_parquet(
        data_root / "sf0.01" / "embeddings.parquet"
    ).embedding
    vectors = [
        *sample_vectors,
        *generate_clustered_vectors(0, 250, 64).astype("f4"),
        None,
        np.zeros(64, "f4"),
    ]
    embeddings = pd.DataFrame({"vec_id": range(len(vectors)), "embedding": vectors})
    embeddings.to_parquet(data_dir / "embeddings.parquet")
    pages = pd.read_parquet(data_root / "sf0.01" / "pages.parquet")
    pages.loc[::3, "html"], pages.loc[::11, ["url", "html"]] = pages.html[1], None
    pages.to_parquet(data_dir / "pages.parquet")
    return data_dir


@pytest.fixture(scope="module")
def results(spark, data_root):
    def run_query(query, scale_factor):
        return query(spark, str(data_root / scale_factor)).toPandas()

    return dict(
        zip(
            SCALE_FACTOR_BY_QUERY,
            run_concurrently(
                spark, *(partial(run_query, *q) for q in SCALE_FACTOR_BY_QUERY.items())
            ),
        )
    )


def sample(data_root, query, table_name):
    return pd.read_parquet(
        data_root / SCALE_FACTOR_BY_QUERY[query] / f"{table_name}.parquet"
    )


def assign_folds(ids, num_folds):
    return ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, roughened, query):
    with duckdb.connect() as connection:
        for path in roughened.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        rows = connection.execute(REFERENCE_SQL_BY_QUERY[query]).fetchall()
        columns = [column[0] for column in connection.description]
    result = query(spark, str(roughened))
    assert (result.columns, collect_row_counts(result)) == (columns, Counter(rows))


def test_language_accuracy_on_held_out_documents(results, data_root):
    query = queries.document_languages
    predictions = sample(data_root, query, "documents").merge(
        results[query], how="left"
    )
    assert predictions.held_out.equals(assign_folds(predictions.doc_id, 4) == 2)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.995
    assert predictions.score.between(0, 1).all()


def test_toxicity_recall_and_precision_on_held_out_documents(results, data_root):
    query = queries.document_toxicity
    predictions = sample(data_root, query, "labels").merge(results[query], how="left")
    assert predictions.held_out.equals(assign_folds(predictions.doc_id, 5) == 0)
    held_out = predictions[predictions.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.85
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.9


def test_resampling_keeps_clean_documents_and_drops_unseen_low_quality_documents(
    results, data_root
):
    query = queries.document_quality
    retention_rates = (
        sample(data_root, query, "labels")
        .merge(results[query])
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] >= 0.995
    assert retention_rates[0] <= 0.02


def test_duplicate_clusters_match_brute_force(results, data_root):
    query = queries.document_duplicates
    docs = sample(data_root, query, "documents")
    actual = Counter(results[query].itertuples(index=False, name=None))
    assert actual == brute_force_deduplicate(zip(docs.doc_id, docs.text))


def test_pieces_cover_every_document(results, data_root):
    pieces = results[queries.packed_sequences]
    docs = sample(data_root, queries.packed_sequences, "documents")
    assert set(pieces.doc_id) == set(docs.doc_id)
    assert pieces.groupby("doc_id").length.transform("sum").equals(pieces.doc_tokens)
    assert pieces.sequence_id.is_unique


def test_source_mixture_respects_token_budget(results, data_root):
    mixture = results[queries.source_mixture]
    budget = (
        sample(data_root, queries.source_mixture, "documents")
        .text.str.split()
        .str.len()
        .sum()
    )
    assert 0.8 * budget < mixture.tokens.sum() <= budget
    assert mixture.groupby("source").weight.first().sum() == pytest.approx(1)
