"""Pack documents into training sequences by power-of-two decomposition.

Each document is split into pieces of the maximum sequence length, plus one piece for each set bit
of the remainder. Each piece becomes its own sequence, and sequences of equal length form a bucket
from which batches are drawn. Sequences never span documents or need padding. See Pouransari et
al., "Dataset decomposition: faster LLM training with variable sequence length curriculum", 2024.

Tokens are never shuffled: each task numbers its own pieces, and only the counts are exchanged.
"""

from __future__ import annotations

from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from tokenizers import Tokenizer

from instep.llm.arrays import Ragged, sizes_to_offsets
from instep.llm.text import (
    BATCH_BYTES,
    Batches,
    decode_texts,
    map_text_partitions,
    iter_slices,
)
from instep.operators.ordering import number_ranges
from instep.sources.scratch import materialize

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 2_000_000
_SPACING_PROBE = " It's  a\ttest,\n\nof 12 Spaces . \r\n"


class _Encoder:
    """Per-task tokenizer with a word-level cache.

    If the tokenizer drops whitespace, a text's token ids are the concatenation of its words' ids.
    Each distinct word is then tokenized once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids, *ids_by_word = self._encode_each(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        self._drops_spaces = full_text_ids == list(chain.from_iterable(ids_by_word))
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode the words in a single tokenizer call, at half the cost of one call per word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        offsets = np.searchsorted(
            token_starts, sizes_to_offsets([len(word) + 1 for word in words])
        )
        return Ragged(np.array(encoding.ids, np.uint32), offsets).to_arrow()

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        # Build the hash table on this block's words rather than on the much larger cache.
        block_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[np.asarray(block_indices.drop_null())] = pc.indices_nonzero(
            block_indices.is_valid()
        )
        cache_misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        words = decode_texts(cache_misses)
        new_token_ids = [
            self._encode_words(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, *new_token_ids])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._drops_spaces:
            return Ragged.from_arrow(
                pa.array(self._encode_each(decode_texts(texts)), _TOKEN_IDS_TYPE)
            )
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        words = word_lists.flatten().dictionary_encode()
        ids_by_word = Ragged.from_arrow(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return Ragged(
            ids_by_word.values, ids_by_word.offsets[word_lists.offsets.to_numpy()]
        )


def piece_lengths(sizes: np.ndarray, max_length: int) -> Ragged:
    """Decompose each size into powers of two up to ``max_length``, in descending order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(powers, len(sizes)), counts.ravel())
    return Ragged(lengths, sizes_to_offsets(counts.sum(axis=1)))


def _split_into_pieces(
    doc_ids: pa.Array, encoded: Ragged, end_id: int, max_length: int
) -> pa.RecordBatch:
    tokens = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_sizes = encoded.sizes + 1
    lengths = piece_lengths(doc_sizes, max_length)
    doc_indices = lengths.owners()
    offsets = sizes_to_offsets(lengths.values)
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(tokens)]
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - sizes_to_offsets(doc_sizes)[doc_indices],
            "length": lengths.values,
            "doc_tokens": doc_sizes[doc_indices],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def decompose_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split it into pieces of power-of-two length.

    Returns each piece's document id, ``start``, ``length``, its document's ``doc_tokens``, and its
    ``token_ids`` as little-endian unsigned 32-bit integers. ``tokenizer_file`` is a JSON definition
    for the ``tokenizers`` library; it is read on the driver and sent to the tasks.

    A null or empty text produces one piece containing only ``end_id``. Each row is split
    independently, even if its id is null or duplicated. No other columns are read or returned.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("the sequence length must be a power of two")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def decompose_partition(batches: Batches) -> Batches:
        encoder = None
        for doc_ids, texts in (batch.columns for batch in batches):
            encoder = encoder or _Encoder(tokenizer_json)
            for rows in iter_slices(texts, BATCH_BYTES):
                yield _split_into_pieces(
                    doc_ids[rows], encoder.encode(texts[rows]), end_id, max_length
                )
            # The Python worker outlives the task, and Arrow would otherwise retain its peak memory.
            pa.default_memory_pool().release_unused()

    texts = docs.select(id_column, text_column)
    piece_schema = "start bigint, length bigint, doc_tokens bigint, token_ids binary"
    pieces = map_text_partitions(
        texts, decompose_partition, f"id {texts.dtypes[0][1]}, {piece_schema}"
    )
    return pieces.withColumnRenamed("id", id_column)


def bucket_sequences(pieces: DataFrame) -> DataFrame:
    """Turn each piece into a sequence by adding a ``sequence_id`` and an ``offset`` of 0.

    Ids are consecutive from 0 and ordered by descending ``length`` bucket, so a batch is a range
    of ids. Within a bucket they follow input partition order. The pieces are materialized once to
    keep the ids stable after executor loss, so select only the columns you need beforehand.
    """
    indexed = pieces.sortWithinPartitions(desc("length")).withColumns(
        {
            "_bucket": -col("length"),
            "_task": spark_partition_id(),
            "_serial": monotonically_increasing_id(),
        }
    )
    numbered = number_ranges(
        materialize(indexed), ["_bucket", "_task"], "_serial", "_number"
    )
    sequence_columns = {
        "sequence_id": col("_number") - 1,
        "offset": lit(0).cast("bigint"),
    }
    return numbered.withColumns(sequence_columns).drop("_number")
