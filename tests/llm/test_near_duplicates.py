"""Tests for DartMinHash and near-duplicate clustering against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from instep.llm import near_duplicates
from instep.llm.arrays import Ragged, mix64
from instep.llm.dart_minhash import (
    occurrence_hashes,
    minhash_signatures,
    weighted_shingles,
)
from instep.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.helpers import collect_row_counts
from tests.llm.corpus import (
    TEXT_SCHEMA,
    brute_force_components,
    generate_sentence,
    table,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = text.lower().split()
    return Counter(
        " ".join(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_deduplicate(rows):
    shingle_counts = {doc_id: shingles(text) for doc_id, text in rows}
    occurrences = {
        n: {f"{s} {i}" for s in counts for i in range(counts[s])}
        for n, counts in shingle_counts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(occurrences, 2)
        if (overlap := len(occurrences[a] & occurrences[b]))
        / (len(occurrences[a]) + len(occurrences[b]) - overlap)
        >= 0.8
    ]
    return Counter(
        (n, root, n == root)
        for n, root in brute_force_components(shingle_counts, edges).items()
    )


def apply_random_edits(rng, text, num_edits):
    text = list(text)
    for index in rng.sample(range(len(text)), num_edits):
        text[index] = f"edit{rng.randrange(10**6)}"
    return text


@pytest.mark.parametrize("elements", [1, 30, 3_000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    weights = np.random.default_rng(elements).choice(
        [0.3, 1, 2, 7.5, 400], size=(2, elements)
    )
    hashes = mix64(np.arange(1, elements + 1, dtype=np.uint64))
    sets = Ragged(np.tile(hashes, 2), np.array([0, elements, 2 * elements]))
    left, right = minhash_signatures(sets, weights.ravel(), 4_096)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left == right).mean() == pytest.approx(similarity, abs=0.03)


def test_occurrence_hashes_preserve_weighted_jaccard():
    texts = ["a b c d e " * 9, "A\tb c d e\n" * 6 + "f"]
    hashes = occurrence_hashes(*weighted_shingles(texts, 5))
    left, right = set(hashes[0]), set(hashes[1])
    assert len(left & right) / len(left | right) == jaccard(*map(shingles, texts))


def test_clusters_match_brute_force_with_skewed_buckets(spark, as_if_large):
    rng = Random(0)
    original = words(rng, 120)
    shared_prefix = words(rng, 70)
    edit_chain = [words(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *[original] * 100,
        *(apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(70)),
        *(shared_prefix + words(rng, rng.randint(4, 40)) for _ in range(70)),
        *edit_chain,
        *(words(rng, 50) for _ in range(20)),
    ]
    rows = list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))
    small_tile_config = SimilarityConfig(tile_probes=16, tile_shingles=3_000)
    assert collect_row_counts(
        near_duplicate_classes(table(spark, TEXT_SCHEMA, rows), small_tile_config)
    ) == brute_force_deduplicate(rows)


def test_connected_components_receives_only_edges_between_hubs(spark, monkeypatch):
    rng = Random(2)
    star_edges = [(node, 7) for node in range(100, 2_000)]
    random_edges = [tuple(rng.sample(range(40), 2)) for _ in range(25)]
    edge_counts = []
    original_components = near_duplicates.connected_components

    def components_spy(edges):
        edge_counts.append(edges.where(edges[0] != edges[1]).count())
        return original_components(edges)

    monkeypatch.setattr(near_duplicates, "connected_components", components_spy)
    edges_df = table(
        spark,
        "id bigint, other bigint",
        [*star_edges, *random_edges, *random_edges, (50, 50)],
    )
    expected = brute_force_components(
        {node for edge in star_edges + random_edges for node in edge},
        star_edges + random_edges,
    )
    assert collect_row_counts(
        near_duplicates.find_component_roots(edges_df)
    ) == Counter(expected.items())
    assert sum(edge_counts) <= len(random_edges)


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rng = Random(1)
    shared_prefix = generate_sentence(rng, 30_000)
    long_text = generate_sentence(rng, 150_000)
    expected_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (5, "Two words"),
        (7, "Three words here"),
        (8, long_text),
        (10, f"{shared_prefix} {generate_sentence(rng, 9_000)}"),
        (11, f"{shared_prefix} {generate_sentence(rng, 9_000)}"),
        (12, "same id, second text"),
        *[(None, "Two words")] * 2,
    ]
    duplicate_rows = [
        (4, " \n"),
        (6, "two\tWORDS"),
        (9, f"{long_text} The end."),
        (12, "same id, first"),
    ]
    docs = with_conflicting_columns(
        table(
            spark, TEXT_SCHEMA, expected_rows + duplicate_rows * 2 + expected_rows[3:5]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(table(spark, TEXT_SCHEMA, [])).isEmpty()
