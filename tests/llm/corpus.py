"""Helpers for building small test tables. All text is generated from random syllables."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"

SYLLABLES = {
    "north": ("ka", "lo", "mi", "tur", "ven", "sa", "ok", "ri", "nen", "ja"),
    "south": ("bé", "qu", "zo", "dra", "ñe", "fi", "gu", "cho", "pe", "xa"),
    "east": ("жа", "ли", "то", "ру", "не", "вы", "ск", "ом", "да", "ше"),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id key rule host path digest count tokens epoch weight score kept log_weight bucket cluster "
    "length start offset vector payload target language _own_0 _salt a.b"
).split()


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(n) for n in CONFLICTING_COLUMNS if n not in df.columns),
    )


def words(rng: Random, count: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_sentence(rng: Random, word_count: int, language: str = "north") -> str:
    return " ".join(words(rng, word_count, language)).capitalize() + "."


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
