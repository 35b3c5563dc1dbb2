"""Pre-run data profiling and referential integrity checks for the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    to_json,
)

from instep.operators.checks import flag_known
from instep.sources import schemas
from instep.sources.schemas import TableSchema
from instep.sources.tables import Tables

# (table, {foreign key column: lookup table}) pairs. Keys reference the lookup's first column.
FOREIGN_KEYS = (
    (
        schemas.WITHDRAWALS,
        {"person_id": schemas.IDENTITIES, "term_code": schemas.TERM_CODES},
    ),
    (
        schemas.COMMENTS,
        {
            "person_id": schemas.IDENTITIES,
            "term_code": schemas.TERM_CODES,
            "level_code": schemas.LEVEL_CODES,
        },
    ),
    (
        schemas.LEVELS,
        {
            "person_id": schemas.IDENTITIES,
            "term_code_eff": schemas.TERM_CODES,
            "level_code": schemas.LEVEL_CODES,
        },
    ),
)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Compute the row count, null count and maximum string length per column in a single pass."""

    def profile_column(column: str, dtype: str) -> Column:
        max_length = (
            F.max(length(column)) if dtype == "string" else lit(None).cast("int")
        )
        return struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            max_length.alias("max_length"),
        )

    profiles = array(*(profile_column(column, dtype) for column, dtype in df.dtypes))
    return df.agg(profiles.alias("columns")).select(inline("columns"))


def profile_inputs(
    tables: Tables, input_schemas: Sequence[TableSchema] = schemas.SYNC_INPUTS
) -> DataFrame:
    """Validate the inputs against their declared schemas and profile the declared columns."""
    tables.require(*input_schemas)
    return reduce(
        DataFrame.union, (profile_table(tables.read(s), s.name) for s in input_schemas)
    )


def find_foreign_key_violations(
    df: DataFrame, table_name: str, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one violation per row and column whose ``value`` is null or missing from its lookup.

    The offending ``row`` is serialized as JSON so violations from different tables can be unioned.
    """
    flagged = df
    for column, lookup in lookups.items():
        flagged = flag_known(flagged, column, lookup, f"_known_{column}", like=df)
    check_results = [
        struct(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("value"),
            col(f"_known_{column}").alias("_known"),
        )
        for column in lookups
    ]
    return (
        flagged.select(*df.columns, inline(array(*check_results)))
        .where(~col("_known"))
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "value",
            to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
        )
    )


def find_all_foreign_key_violations(tables: Tables) -> DataFrame:
    """Return the violations of all :data:`FOREIGN_KEYS`."""
    required = {
        s.name: s
        for schema, lookups in FOREIGN_KEYS
        for s in (schema, *lookups.values())
    }
    tables.require(*required.values())
    violations = (
        find_foreign_key_violations(
            tables.read(schema),
            schema.name,
            {c: tables.read(s) for c, s in lookups.items()},
        )
        for schema, lookups in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, violations)


def count_violations(violations: DataFrame) -> DataFrame:
    """Count null and unknown values per checked column, including those with zero violations."""
    column_structs = [
        struct(lit(schema.name).alias("table_name"), lit(column).alias("column_name"))
        for schema, lookups in FOREIGN_KEYS
        for column in lookups
    ]
    checked_columns = violations.sparkSession.range(1).select(
        inline(array(*column_structs))
    )
    flagged = violations.select(
        "table_name", "column_name", "value", col("value").isNull().alias("_null")
    )
    return (
        flagged.unionByName(checked_columns, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            count_if("_null").alias("null_rows"),
            count("value").alias("unknown_rows"),
            count_distinct("value").alias("unknown_values"),
        )
    )
