"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from instep.operators.skew import PIECE_ROWS_SETTING
from instep.plans.run import Run
from instep.queries import load_sql
from instep.sources import schemas
from instep.sources.schemas import TableSchema
from instep.sources.tables import Tables

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    PIECE_ROWS_SETTING: "5",
}

RUN = Run(
    7,
    "clerk",
    started=datetime(2024, 1, 15, 13, 4, 5),
    ended=datetime(2024, 1, 15, 13, 5),
)
EARLIER_TIMESTAMP = datetime(2015, 6, 1, 9, 30)
MARCH, APRIL = date(2015, 3, 5), date(2015, 4, 9)
SAYS_MARCH = "Withdrawal Date 05-Mar-2015"
SAYS_APRIL = "Withdrawal Date 09-Apr-2015"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_ddl(schema: TableSchema | str) -> str:
    return schema if isinstance(schema, str) else schema.ddl


def make_arrow_table(schema: TableSchema | str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, _to_ddl(schema).split(","))
    ]
    names = [name for name, _ in fields]
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: TableSchema | str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), _to_ddl(schema))


def write_rows(path: Path, schema: TableSchema | str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def run_reference_sql(
    query_name: str, data_dir: str | Path
) -> tuple[list[str], list[tuple]]:
    """Run a bundled SQL query in DuckDB against ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(load_sql(query_name))
        return [column[0] for column in result.description], result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def comment(
    text: str | None, person: int = 1, term: str = "201510", level: str = "UG"
) -> tuple:
    return (person, level, term, text, "STAFF", EARLIER_TIMESTAMP)


def make_sample_tables(spark: SparkSession, **overrides: Iterable[tuple]) -> Tables:
    """Build tables for three synthetic students. Run 7 is an update run and run 8 an audit run.

    Person 1 has an outdated comment. Person 2 has no comment and a null level. Person 3 has a
    correct comment in another term and an unrelated comment from before the cutoff.
    """
    rows_by_table = {
        "withdrawals": [
            (1, "201510", 1, APRIL, EARLIER_TIMESTAMP),
            (1, "201510", 2, MARCH, EARLIER_TIMESTAMP),
            (2, "201510", 1, APRIL, EARLIER_TIMESTAMP),
            (3, "201520", 1, APRIL, EARLIER_TIMESTAMP),
        ],
        "transcript_comments": [
            comment(SAYS_APRIL),
            comment(SAYS_APRIL, 3, "201520"),
            comment("Merit list", 3, "201110"),
        ],
        "identities": [
            (1, "S1", "doe", "jane", None),
            (2, None, "ABEL", None, None),
            (3, "S3", "roe", "max", ""),
        ],
        "study_levels": [(1, "201010", "UG"), (2, "201010", None), (3, "201010", "UG")],
        "run_params": [
            ("SYNC", 7, "01", " U "),
            ("SYNC", 8, "01", "A"),
            ("SYNC", 9, "01", "u"),
        ],
        "param_defs": [("SYNC", "01", "Run mode")],
        **overrides,
    }
    input_schemas = (schemas.TIMED_WITHDRAWALS, *schemas.SYNC_INPUTS[1:])
    return Tables.of(
        spark,
        **{s.name: make_df(spark, s, rows_by_table[s.name]) for s in input_schemas},
    )
