"""Read input tables with their declared schemas from directories, a catalog or DataFrames."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from instep.operators.sizes import size_tasks, stored_bytes
from instep.session import run_concurrently
from instep.sources.files import HadoopFileSystem
from instep.sources.schemas import TableSchema

Source = str | DataFrame


class SchemaMismatch(ValueError):
    """A declared column is missing from an input or has the wrong type."""


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table's Parquet extract in ``folder``."""
    return posixpath.join(folder, f"{name}.parquet")


def open_source(spark: SparkSession, source: Source) -> DataFrame:
    """Load a source. Strings with a slash are Parquet paths; other strings name catalog tables."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that Spark can optimize out of joins and unions."""
    fields = StructType.fromDDL(ddl)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def validate_schema(df: DataFrame, schema: TableSchema) -> None:
    """Raise :class:`SchemaMismatch` if a declared column is missing or has the wrong type."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    mismatches = [
        f"{schema.name}.{column} is {actual_types.get(column, 'absent')}, expected {dtype}"
        for column, dtype in schema.columns.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def select_declared_columns(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Validate ``df`` against ``schema`` and select only the declared columns."""
    validate_schema(df, schema)
    return df.selectExpr(*schema.columns)


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null. Extracts hold both, but the source database equates them."""
    return df.selectExpr(
        *(
            (
                f"nullif(`{column}`, '') AS `{column}`"
                if dtype == "string"
                else f"`{column}`"
            )
            for column, dtype in df.dtypes
        )
    )


def scan_table(
    spark: SparkSession,
    source: Source,
    schema: TableSchema,
    where: Column | None = None,
) -> DataFrame:
    """Read the declared columns of a table, converting empty strings to null.

    ``where`` is applied to the raw values to allow predicate pushdown. Spark cannot push down
    a filter on a string column that has already been normalized.
    """
    df = select_declared_columns(open_source(spark, source), schema)
    return empty_strings_to_null(df if where is None else df.where(where))


class Tables:
    """A job's input tables. Each is opened once, so all steps see the same files.

    Opening large tables by path or name also tunes the session's task sizing to the input size.
    """

    def __init__(self, spark: SparkSession, resolve_source: Callable[[str], Source]):
        self.spark = spark
        self._locate = resolve_source
        self._opened: dict[str, DataFrame] = {}
        self._sizes: list[int] = []

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Create inputs from Parquet files or directories named ``<folder>/<table>.parquet``."""
        return cls(spark, partial(table_path, folder))

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> Tables:
        """Create inputs from catalog tables named ``<namespace>.<table>``."""
        return cls(spark, lambda name: f"{namespace}.{name}")

    @classmethod
    def of(cls, spark: SparkSession, **sources: Source) -> Tables:
        """Create inputs from a path, catalog name or DataFrame for each table."""
        return cls(spark, sources.__getitem__)

    def replacing(self, table_name: str, source: Source) -> Tables:
        """Return a copy of these inputs with one table's source overridden."""
        return Tables(
            self.spark, lambda name: source if name == table_name else self._open(name)
        )

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            source = self._locate(name)
            self._opened[name] = open_source(self.spark, source)
            if isinstance(source, str):
                self._sizes.append(stored_bytes(self._opened[name]))
                size_tasks(self.spark, sum(self._sizes))
        return self._opened[name]

    def require(self, *schemas: TableSchema) -> Tables:
        """Open the tables concurrently and fail fast on any schema mismatch."""
        unopened = {schema.name for schema in schemas} - self._opened.keys()
        run_concurrently(self.spark, *(partial(self._open, name) for name in unopened))
        for schema in schemas:
            validate_schema(self._open(schema.name), schema)
        return self

    def state_of(self, schema: TableSchema) -> tuple | None:
        """Fingerprint the table's files to detect changes. Return ``None`` for non-path sources."""
        source = self._locate(schema.name)
        if isinstance(source, DataFrame) or "/" not in source:
            return None
        return sorted(self._open(schema.name).inputFiles()), HadoopFileSystem(
            self.spark
        ).states(source)

    def as_stored(self, schema: TableSchema) -> DataFrame:
        """Read the declared columns without normalizing their values."""
        return select_declared_columns(self._open(schema.name), schema)

    def read(self, schema: TableSchema, where: Column | None = None) -> DataFrame:
        """Read the declared columns, converting empty strings to null; see :func:`scan_table`."""
        return scan_table(self.spark, self._open(schema.name), schema, where)
