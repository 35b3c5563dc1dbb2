"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters share hash functions and
are interleaved with one bit per language in every cell, so a single lookup returns a bitmask of all
languages containing an n-gram. A text is assigned the language with the most hits after correcting
for expected false positives.

Spark counts the n-grams and builds the filters. Prediction takes a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    shiftrightunsigned,
)

from instep.llm.arrays import Ragged
from instep.llm.frames import unit_hash
from instep.llm.text import (
    CHARACTER_CLASSES,
    LETTER,
    Batches,
    iter_text_blocks,
    to_code_points,
    map_text_partitions,
    map_text_blocks,
)
from instep.sources.scratch import materialize

UNDETERMINED = "und"

ORDERS = (3, 5)
NUM_HASHES = 3
CELL_BITS = 20
CELLS = 1 << CELL_BITS

# Eight languages take 1 MB, so the filters sent to each task total at most 64 MB.
MAX_LANGUAGES = 512

_ANY_LETTER = r"\p{L}"
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def letter_ngrams(texts: list[str]) -> list[Ragged]:
    """Hash the n-grams of each order, after lowercasing and collapsing non-letters to one space."""
    code_points = to_code_points([text.lower() for text in texts])
    is_letter = CHARACTER_CLASSES.take(code_points.values) >= LETTER
    mask = is_letter | np.roll(is_letter, 1)
    mask[code_points.offsets[:-1]] = True
    letters = Ragged(
        np.where(is_letter, code_points.values, ord(" ")), code_points.offsets
    ).where(mask)
    return [letters.ngrams(order) for order in ORDERS]


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            for block in iter_text_blocks(batch["text"].filter(languages == language)):
                hashes = np.concatenate(
                    [order_ngrams.values for order_ngrams in letter_ngrams(block)]
                )
                ngrams, counts = np.unique(hashes.view(np.int64), return_counts=True)
                language_ids = np.full(len(ngrams), language)
                yield pa.record_batch(
                    {"language": language_ids, "ngram": ngrams, "count": counts}
                )


def _select_distinctive_ngrams(
    examples: DataFrame, min_share: float, min_contrast: float
) -> DataFrame:
    counts = materialize(
        map_text_partitions(
            examples, _count_ngrams, "language int, ngram bigint, count bigint"
        )
        .groupBy("language", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    return (
        counts.join(broadcast(totals), "language")
        .withColumn("share", col("count") / col("total"))
        .where(col("share") >= min_share)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("ngram")))
        .where(col("share") >= col("greatest") * min_contrast)
    )


def _build_bit_sliced_filters(ngrams: DataFrame, num_languages: int) -> np.ndarray:
    """Build the Bloom filters, storing language ``l`` in bit ``l % 8`` of ``result[l // 8, cell]``."""
    cells = [
        shiftrightunsigned("ngram", CELL_BITS * hash_idx).bitwiseAND(CELLS - 1)
        for hash_idx in range(NUM_HASHES)
    ]
    # Pack eight cells per 64-bit word, so the driver collects at most twice the filters' size.
    word_idx = expr(f"(language div 8 * {CELLS} + cell) div 8").alias("word")
    bit = expr("shiftleft(1L, int(cell % 8 * 8 + language % 8))")
    nonzero_words = (
        ngrams.select("language", explode(array(*cells)).alias("cell"))
        .groupBy(word_idx)
        .agg(bit_or(bit).alias("bits"))
        .toArrow()
    )
    words = np.zeros(-(-num_languages // 8) * CELLS // 8, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8).reshape(-1, CELLS)


def _popcounts(
    masks: np.ndarray, row_idx: np.ndarray | int, num_rows: int
) -> np.ndarray:
    """Count, per row, how many one-byte masks have each of the eight bits set."""
    histogram = np.bincount(row_idx * np.int64(256) + masks, minlength=num_rows * 256)
    return histogram.reshape(num_rows, 256) @ _BITS_OF_BYTE


@dataclass(frozen=True)
class LanguageFilters:
    """Learned languages, most frequent first, with their Bloom filters and false-positive rates."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, languages: tuple[str, ...], cells: np.ndarray) -> LanguageFilters:
        """Wrap prebuilt filters, estimating each false-positive rate from its fill ratio."""
        set_bits = np.hstack([_popcounts(plane, 0, 1) for plane in cells])[
            0, : len(languages)
        ]
        return cls(languages, cells, (set_bits / CELLS) ** NUM_HASHES)

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated fraction of n-grams per language, and its n-gram count."""
        hits, counts = 0, 0
        for ngrams in letter_ngrams(texts):
            hashes, row_idx = ngrams.values.view(np.int64), ngrams.owners()
            masks = np.uint8(255)
            for hash_idx in range(NUM_HASHES):
                cell_idx = (hashes >> CELL_BITS * hash_idx) & (CELLS - 1)
                masks = masks & self.cells.take(cell_idx, axis=1)
            hits = hits + np.hstack(
                [_popcounts(plane, row_idx, len(texts)) for plane in masks]
            )
            counts = counts + ngrams.sizes
        hit_rates = hits[:, : len(self.languages)] / np.maximum(counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        return (
            np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1),
            counts,
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the whole text's ``language`` and ``score`` (n-gram match fraction).

        Null texts and texts without letters get ``und`` and 0, as do all texts if no languages were
        learned. Ties, such as for an unknown script, go to the language with the most documents.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_block(texts: list[str]) -> pa.Array:
            shares, counts = self.shares(texts)
            label_idx = np.where(counts > 0, shares.argmax(axis=1), len(self.languages))
            fields = [labels.take(label_idx), pa.array(shares.max(axis=1))]
            return pa.StructArray.from_arrays(fields, ["language", "score"])

        return map_text_blocks(
            predict_block, "struct<language: string, score: double>", text
        )

    def keep_known(
        self, docs: DataFrame, min_score: float = 0.2, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows whose text scores above ``min_score`` in any learned language.

        If no languages were learned, texts cannot be scored, so only those without letters are
        dropped.
        """
        if self.languages == (UNDETERMINED,):
            return docs.where(col(text_column).rlike(_ANY_LETTER))
        return docs.where(self.predict(text_column)["score"] > min_score)


def learn_languages(
    docs: DataFrame,
    examples_per_language: int = 2_000,
    min_share: float = 2e-6,
    min_contrast: float = 0.2,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageFilters:
    """Train filters on a hash sample of about ``examples_per_language`` documents per language.

    An n-gram is added to a language's filter if its relative frequency meets two thresholds. It
    must be at least ``min_share``, which bounds the filter's load, and at least ``min_contrast``
    times that in any other language, which excludes quotations and mislabelled text. Rows with a
    null language or no letters are ignored, and duplicate texts count once.
    """
    labelled = docs.select(
        col(language_column).cast("string").alias("name"),
        col(text_column).alias("text"),
    ).where(col("name").isNotNull() & col("text").rlike(_ANY_LETTER))
    ranked_languages = labelled.groupBy("name").count().orderBy(desc("count"), "name")
    doc_counts = dict(ranked_languages.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} names more than {MAX_LANGUAGES} languages")
    if not doc_counts:
        return LanguageFilters.of((UNDETERMINED,), np.zeros((1, CELLS), np.uint8))

    language_id = (array_position(lit(list(doc_counts)), col("name")) - 1).cast("int")
    doc_count = get(lit(list(doc_counts.values())), col("language"))
    examples = (
        labelled.select(language_id.alias("language"), "text")
        .where(unit_hash("text") * doc_count < examples_per_language)
        .distinct()
    )
    ngrams = _select_distinctive_ngrams(examples, min_share, min_contrast)
    return LanguageFilters.of(
        tuple(doc_counts), _build_bit_sliced_filters(ngrams, len(doc_counts))
    )
