"""Term matching and lexicon mining for text classification.

A term is a lowercase word or phrase, or a stem followed by a ``*`` wildcard that matches any
suffix. Words are runs of letters and digits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    substring,
    transform,
    xxhash64,
)

from instep.llm.arrays import Ragged
from instep.llm.text import DIGIT, CHARACTER_CLASSES, to_code_points, map_text_blocks

STEM_LENGTHS = range(3, 9)
MAX_MINED_TERMS = 4_096


class TermFinder:
    """Aho-Corasick matcher that finds any number of distinct terms in one pass over a text."""

    def __init__(self, terms: Sequence[str]):
        self._count = len(terms)
        self._automaton = ahocorasick.Automaton()
        for term_idx, term in enumerate(terms):
            self._automaton.add_word(f" {term} ".removesuffix("* "), term_idx)
        self._automaton.make_automaton()

    def find(self, texts: list[str]) -> Ragged:
        """Return the sorted, distinct indices of the terms found in each text."""
        code_points = to_code_points([text.lower() for text in texts])
        normalised = np.where(
            CHARACTER_CLASSES.take(code_points.values) >= DIGIT,
            code_points.values,
            ord(" "),
        )
        matches = (
            self._automaton.iter(normalised.tobytes().decode("utf-32-le"))
            if self._count
            else ()
        )
        match_ends, term_idx = np.array(list(matches), np.int64).reshape(-1, 2).T
        row_idx = np.searchsorted(code_points.offsets, match_ends, side="right") - 1
        row_idx, term_idx = np.divmod(
            np.unique(row_idx * self._count + term_idx), max(self._count, 1)
        )
        return Ragged(term_idx, np.searchsorted(row_idx, np.arange(len(texts) + 1)))

    def column(self, text: Column | str) -> Column:
        """Apply :meth:`find` to a text column and return an array column of term indices."""
        return map_text_blocks(
            lambda texts: self.find(texts).to_arrow(), "array<bigint>", text
        )


def _words_and_stems(text_column: str) -> Column:
    def expand_word(word: Column) -> Column:
        stems = [
            concat(substring(word, 1, length), lit("*")) for length in STEM_LENGTHS
        ]
        max_stems = greatest(F.length(word) - STEM_LENGTHS.start + 1, lit(0))
        return F.slice(array(word, *stems), 1, max_stems + 1)

    words = regexp_extract_all(lower(text_column), lit(r"[\p{L}\p{N}]+"), 0)
    return array_distinct(flatten(transform(array_distinct(words), expand_word)))


def mine_terms(examples: DataFrame) -> list[str]:
    """Return the words and stems in ``text`` most strongly associated with a ``target`` near 1.

    A term qualifies if most examples containing it are positive and its log-likelihood ratio
    against the base rate exceeds a threshold. The threshold grows with the number of examples,
    because more examples mean more candidate terms are tested.
    """
    num_examples, base_rate = examples.agg(count("*"), avg("target")).first()
    if not num_examples or not 0 < base_rate < 1:
        return []
    precision = least(avg("target"), lit(1 - 1e-9))
    error_rate = 1 - precision
    divergence = precision * log(precision / base_rate) + error_rate * log(
        error_rate / (1 - base_rate)
    )
    ranked_terms = (
        examples.select(explode(_words_and_stems("text")).alias("term"), "target")
        .groupBy("term")
        .agg(precision.alias("precision"), (count("*") * divergence).alias("evidence"))
        .where(
            (col("precision") > max(base_rate, 0.5))
            & (col("evidence") > math.log(num_examples) + 2)
        )
        .orderBy(desc("evidence"), "term")
    )
    return [row.term for row in ranked_terms.take(MAX_MINED_TERMS)]


def count_term_sets(
    examples: DataFrame, terms: Sequence[str], weight: Column | int = 1
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the distinct term sets in a bounded sample, with their example counts and target sums.

    Both aggregates are weighted by ``weight``.
    """
    set_stats = (
        examples.withColumns(
            {"terms": TermFinder(terms).column("text"), "weight": lit(weight)}
        )
        .groupBy("terms")
        .agg(
            F.sum("weight").alias("count"),
            F.sum(col("weight") * col("target")).alias("positive"),
        )
        .withColumn("order", xxhash64("terms"))
        .toArrow()
        .sort_by("order")
    )
    term_sets = Ragged.from_arrow(set_stats["terms"])
    return term_sets, set_stats["count"].to_numpy(), set_stats["positive"].to_numpy()


def induce_lexicon(examples: DataFrame) -> list[str]:
    """Greedily select a short list of mined terms covering the positive examples, best first.

    Each term must cover at least two more positives than negatives among the examples not yet
    covered. This excludes spurious terms, such as the hundreds of harmless words in a heavily
    duplicated positive text.
    """
    terms = sorted(
        mine_terms(examples), key=lambda term: (-len(term.rstrip("*")), term)
    )
    if not terms:
        return []
    term_sets, counts, positive_counts = count_term_sets(examples, terms)
    set_idx = term_sets.owners()
    net_positives = 2 * positive_counts - counts
    selected = []
    while (
        gains := np.bincount(term_sets.values, net_positives[set_idx], len(terms))
    ).max() >= 2:
        selected.append(terms[gains.argmax()])
        net_positives[set_idx[term_sets.values == gains.argmax()]] = 0
    return selected
