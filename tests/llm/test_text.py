"""Tests for the array helpers. A text's hashes must not depend on other texts in its block."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from instep.llm.arrays import union_sets
from instep.llm.dart_minhash import weighted_shingles
from instep.llm.language import letter_ngrams
from instep.llm.quality import ngram_buckets
from instep.llm.text import iter_text_blocks
from tests.llm.corpus import brute_force_components

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text() | st.text("ab .\n\0"), min_size=1, max_size=5))
def test_batched_features_match_single_text_features(texts):
    def extract_features(block):
        return [
            *letter_ngrams(block),
            *ngram_buckets(block),
            weighted_shingles(block, 5)[0],
        ]

    for row, text in enumerate(texts):
        for batched, single in zip(
            extract_features(texts), extract_features([text]), strict=True
        ):
            assert batched[row].tolist() == single[0].tolist()


@HYPOTHESIS_SETTINGS
@given(st.text())
def test_letter_ngrams_exist_iff_text_contains_letter(text):
    assert any(len(ngrams[0]) for ngrams in letter_ngrams([text])) == any(
        map(str.isalpha, text)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_union_sets_finds_connected_components(pairs):
    roots = np.arange(30)
    union_sets(roots, *np.array(pairs).T)
    assert dict(enumerate(roots)) == brute_force_components(range(30), pairs)


def test_blocks_respect_size_limits_and_preserve_all_texts():
    texts = [None] * 10_000 + ["x" * 1_000_000, "é" * 50_000, "a", "b" * 100_000] * 3
    blocks = list(iter_text_blocks(pa.array(texts)))
    assert [text for block in blocks for text in block] == [
        text or "" for text in texts
    ]
    assert max(map(len, blocks)) <= 4_096
    assert all(sum(map(len, block[:-1])) < 200_000 for block in blocks)


def test_invalid_utf8_decodes_to_replacement_character():
    # Deliberately corrupted bytes.
    assert list(iter_text_blocks(pa.array([b"ab\xff"]).view(pa.string()))) == [
        ["ab\ufffd"]
    ]
