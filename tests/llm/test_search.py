"""Tests for MaxScore search against brute-force scoring of every query-document pair."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from instep.llm.arrays import Ragged, sizes_to_offsets
from instep.llm.search import Shard, quantised_terms, top_k_search
from tests.helpers import collect_row_counts
from tests.llm.corpus import VECTOR_SCHEMA, table, with_conflicting_columns

SPARSE_VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def generate_sparse_rows(rng, num_rows):
    sizes = [rng.randrange(8) for _ in range(num_rows)]
    return [
        (row_id, rng.choices(range(25), k=size), rng.choices(range(-3, 6), k=size))
        for row_id, size in enumerate(sizes)
    ]


def brute_force_top_k(documents, query, k):
    def score(document):
        query_entries = list(zip(*query[1:]))
        doc_entries = list(zip(*document[1:]))
        return sum(
            a * b
            for query_term, a in query_entries
            for doc_term, b in doc_entries
            if query_term == doc_term
        )

    return sorted(
        ((d[0], score(d)) for d in documents), key=lambda hit: (-hit[1], hit[0])
    )[:k]


def make_shard(rows):
    terms, weights = (
        np.array([x for row in rows for x in row[n]], np.int64) for n in (1, 2)
    )
    offsets = sizes_to_offsets([len(row[1]) for row in rows])
    return Shard(np.array([row[0] for row in rows]), Ragged(terms, offsets), weights)


def search_top_k(shard, terms, weights, k):
    query = (np.array(values, np.int64) for values in (terms, weights))
    return list(zip(*shard.top_k(*query, np.arange(len(shard.ids)), k)))


@pytest.mark.parametrize(("documents", "k"), [(300, 1), (300, 10), (12, 10), (3, 10)])
def test_shard_matches_brute_force_with_ties_and_negative_weights(documents, k):
    rng = Random(k)
    rows = rng.sample(generate_sparse_rows(rng, documents), documents)
    shard = make_shard(rows)
    for query in generate_sparse_rows(rng, 80):
        assert search_top_k(shard, *query[1:], k) == brute_force_top_k(rows, query, k)


def test_shard_without_postings_scores_zero():
    assert search_top_k(make_shard([(4, [], []), (2, [], [])]), [1], [1], 1) == [(2, 0)]


def test_skips_postings_of_non_essential_terms(monkeypatch):
    shard = make_shard(
        [(n, [0, 1], [1, 50 + n]) if n < 5 else (n, [0], [2]) for n in range(1_000)]
    )
    traversed_terms = []
    original_postings = shard.postings
    monkeypatch.setattr(
        shard,
        "postings",
        lambda term: traversed_terms.append(term) or original_postings(term),
    )
    assert search_top_k(shard, [0, 1], [1, 1], 2) == [(4, 55), (3, 54)]
    assert traversed_terms == [1]


def test_score_overflow_raises():
    with pytest.raises(OverflowError):
        search_top_k(make_shard([(1, [0], [2**40])]), [0], [2**40], 1)


def test_results_merged_across_shards_and_blocks_match_brute_force(spark):
    rows = generate_sparse_rows(Random(0), 200)
    edge_case_rows = [
        (None, [1], [9]),
        (900, None, None),
        (901, [1, 2], [9]),
        (902, [1], [None]),
        *rows[:30],
    ]
    documents = with_conflicting_columns(
        table(spark, SPARSE_VECTOR_SCHEMA, rows + edge_case_rows)
    )
    hits = top_k_search(documents, documents.where("id % 5 < 2"), 4, True, 300, 150)
    assert collect_row_counts(hits) == Counter(
        (query[0], rank, *hit)
        for query in rows
        if query[0] % 5 < 2
        for rank, hit in enumerate(
            brute_force_top_k([r for r in rows if r is not query], query, 4), 1
        )
    )


def test_empty_documents_or_queries_return_no_rows(spark):
    non_empty = table(spark, SPARSE_VECTOR_SCHEMA, [(1, [1], [1])])
    empty = table(spark, SPARSE_VECTOR_SCHEMA, [])
    assert top_k_search(non_empty, empty).isEmpty()
    assert top_k_search(empty, non_empty).isEmpty()


def test_quantisation_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantised = quantised_terms(
        table(spark, VECTOR_SCHEMA, enumerate(vectors)), scale=1024
    )
    assert sorted(map(tuple, quantised.collect())) == [
        (0, [0, 1], [512, -1]),
        (1, [], []),
    ]
