"""Mixing sources by temperature, within a budget of tokens.

A source's weight is its share of the tokens raised to an exponent and normalised: 1 keeps the
shares and 0 makes them equal. The exponent is found by bisection. The weight gives the source a
quota of the budget, which it fills in epochs. Its documents are dealt into blocks, every epoch
takes the blocks in a new random order, and the last epoch stops where the quota is full.

That stopping point is one row per source, so each document can tell by itself how often it is
used, and no text is shuffled. A source of n documents has √n blocks, so no window holds more than
about √n rows however large the source is. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from instep.llm.frames import (
    restore_input_columns,
    join_lookup,
    alias_input_columns,
    unit_hash,
)
from instep.operators.skew import salted_join
from instep.sources.scratch import materialize

_BISECTIONS = 50
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Mixture:
    """A planned mix.

    ``sources`` has each source's ``tokens``, ``weight`` and ``quota``. ``documents`` has every
    input row once for each use, with exactly the input's columns. ``schedule`` is the same with
    the row's ``tokens``, its source's ``weight``, the ``epoch`` from 0, and a ``position`` from 0
    to 1 by which to sort for training; these replace input columns of the same names.
    """

    exponent: float
    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame


def _bisect_exponent(holds: Callable[[float], bool]) -> float:
    """Where from 0 to 1 a condition begins to hold for good; 1 if it never does."""
    low, high = 0.0, 0.0 if holds(0.0) else 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def _normaliser(sizes: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sizes.items())


def choose_exponent(
    sizes: Mapping[int, int], budget: float, target_entropy: float, max_repeats: float
) -> float:
    """The mildest exponent that reaches the entropy, or else the boldest that the limit allows.

    ``sizes`` says how many sources have each number of tokens. As the exponent rises, the entropy
    of the weights falls, and so does the number of epochs of the smallest source.
    """
    sources = sum(sizes.values())
    if sources < 2:
        return 1.0

    def entropy(exponent: float) -> float:
        whole = _normaliser(sizes, exponent)
        weights = ((size**exponent / whole, count) for size, count in sizes.items())
        return -math.fsum(count * w * math.log(w) for w, count in weights) / math.log(
            sources
        )

    def repeats(exponent: float) -> float:
        return budget * min(sizes) ** (exponent - 1) / _normaliser(sizes, exponent)

    return max(
        _bisect_exponent(
            lambda exponent: entropy(exponent) <= target_entropy + _TOLERANCE
        ),
        _bisect_exponent(lambda exponent: repeats(exponent) <= max_repeats),
    )


def _first_overflow(sized: DataFrame, order: str) -> DataFrame:
    """Per source, the first value of ``order`` whose tokens no longer fit, and the room left."""
    so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy(order))
    return (
        sized.groupBy("source", "room", order)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("room", col("room") - so_far + col("tokens"))
        .where(col("room").between(0, col("tokens") - 1))
        .select("source", col(order).alias(f"stop_{order}"), "room")
    )


def _block_sort_key(epoch: str, seed: int) -> Column:
    """When in an epoch, from 0 to 1, the document's block comes up."""
    return unit_hash(lit(seed), "source", epoch, pmod("key", "blocks"))


def _fits_remaining_quota() -> Column:
    return (col("room") > 0) & (col("tokens") <= col("room"))


def _with_epoch_cutoffs(sized: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Add the block, and the document in it, before which each source's last epoch stops.

    That epoch passes over documents that could never fit, and may then run to its end.
    """
    fitting = salted_join(sized, quotas, ["source"]).where(_fits_remaining_quota())
    last_epoch = fitting.withColumn("turn", _block_sort_key("epochs", seed))
    blocks = materialize(_first_overflow(last_epoch, "turn"))
    in_block = salted_join(last_epoch.drop("room"), blocks, ["source"], like=sized)
    documents = _first_overflow(in_block.where(col("turn") == col("stop_turn")), "key")
    stops = blocks.drop("room").join(documents.drop("room"), "source")
    at_the_end = coalesce("stop_turn", (col("room") > 0).cast("double"))
    return quotas.join(stops, "source", "left").withColumn("stop_turn", at_the_end)


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.98,
    max_repeats: float = 4.0,
    budget_share: float = 1.0,
    seed: int = 0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> Mixture:
    """Mix ``docs`` to ``budget_share`` times their tokens, with the sources more evenly weighted.

    The weights are flattened until their entropy is ``target_entropy`` times that of equal
    weights, unless a source would be gone through more than ``max_repeats`` times. A source falls
    short of its quota by less than one document. ``tokens`` gives a document's size; by default
    it is the number of words between white space.

    A null source is a source like any other. Null and empty texts have no tokens and go along
    with their blocks, but a source without any token is left out. Rows that share an id, null
    included, are used or left together. An empty table gives an empty mix.
    """
    if not 0 <= budget_share <= max_repeats:
        raise ValueError("the budget cannot be filled within the limit on repeats")
    tokens = regexp_count(text_column, lit(r"\S+")) if tokens is None else tokens
    rows = alias_input_columns(
        docs,
        source=struct(col(source_column).alias("name")),
        key=xxhash64(lit(seed), id_column),
        tokens=greatest(tokens.cast("bigint"), lit(0)),
    )
    sized = materialize(rows.select("source", "key", "tokens"))
    totals = materialize(
        sized.groupBy("source")
        .agg(F.sum("tokens").alias("total"), ceil(sqrt(F.count("*"))).alias("blocks"))
        .where(col("total") > 0)
    )
    # Distinct totals add up to no more than all t tokens, so there are fewer than √(2t) of them.
    sizes = dict(totals.groupBy("total").count().collect())
    budget = budget_share * _normaliser(sizes, 1.0)
    exponent = choose_exponent(sizes, budget, target_entropy, max_repeats)

    weight = F.pow("total", lit(exponent)) / (_normaliser(sizes, exponent) or 1.0)
    quotas = totals.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("bigint")}
    ).withColumns(
        {"epochs": expr("quota div total"), "room": col("quota") % col("total")}
    )

    place = struct(
        _block_sort_key("epochs", seed).alias("stop_turn"), col("key").alias("stop_key")
    )
    once_more = _fits_remaining_quota() & (place < struct("stop_turn", "stop_key"))
    progress = (col("epoch") + _block_sort_key("epoch", seed)) / (
        col("epochs") + col("stop_turn")
    )
    used = (
        join_lookup(rows, _with_epoch_cutoffs(sized, quotas, seed), ["source"])
        .withColumn("epoch", explode(sequence(lit(0), "epochs")))
        .where((col("epoch") < col("epochs")) | once_more)
        .withColumn("position", progress)
    )
    sources = quotas.select("source.name", "total", "weight", "quota")
    return Mixture(
        exponent,
        sources.toDF("source", "tokens", "weight", "quota"),
        documents=restore_input_columns(used, docs),
        schedule=restore_input_columns(
            used, docs, "tokens", "weight", "epoch", "position"
        ),
    )
