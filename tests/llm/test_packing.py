"""Tests for power-of-two packing. Pieces must exactly reproduce each text's tokenizer output."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from instep.llm.packing import bucket_sequences, decompose_documents, piece_lengths
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    TEXT_SCHEMA,
    generate_sentence,
    table,
    with_conflicting_columns,
)

# Synthetic texts with unusual whitespace, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "It's 's ΟΔΟΣ İstanbul e\u0301 \u0301x ﬁ 𠮷🙂 a\u00a0b\u2003c \x1c\x1f\x85 \0 \u00a0",
    "before<|endoftext|>after <|startoftext|> 12.50%",
    "x" * 30_000,
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def test_piece_lengths_follow_binary_decomposition():
    lengths = piece_lengths(np.array([1, 16, 21, 39]), max_length=16)
    assert [lengths[row].tolist() for row in range(4)] == [
        [1],
        [16],
        [16, 4, 1],
        [16, 16, 4, 2, 1],
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_token_is_packed_into_exactly_one_sequence(spark, name):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fuzzed_texts = ["".join(rng.choices(EDGE_CASE_TEXTS[3], k=60)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        generate_sentence(rng, 40_000),
        *(generate_sentence(rng, n) for n in range(1, 60)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_conflicting_columns(table(spark, TEXT_SCHEMA, rows))
    packed = bucket_sequences(
        decompose_documents(docs, get_tokenizer_path(name), 2, max_length=64)
    )
    assert "hashpartitioning" not in get_executed_plan(packed)
    pieces = sorted(packed.collect(), key=lambda piece: piece.sequence_id)

    encoded = [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
        for n, t in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (n, len(ids), *indexed_token)
        for n, ids in encoded
        for indexed_token in enumerate(ids)
    )
    lengths = [piece.length for piece in pieces]
    assert lengths == sorted(
        (len(piece.token_ids) // 4 for piece in pieces), reverse=True
    )
    assert set(lengths) == {1, 2, 4, 8, 16, 32, 64}
    assert [(p.sequence_id, p.offset) for p in pieces] == [
        (n, 0) for n in range(len(pieces))
    ]


def test_accepts_empty_input_and_rejects_non_power_of_two_length(spark):
    docs = table(spark, TEXT_SCHEMA, [])
    path = get_tokenizer_path("word_bpe_49k.json")
    assert bucket_sequences(decompose_documents(docs, path, 2)).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(docs, path, 2, max_length=100)
