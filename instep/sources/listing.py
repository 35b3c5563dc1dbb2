"""Text reports, stored as directories of UTF-8 part files that preserve line order."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

from instep.operators.ordering import number_ranges
from instep.sources.files import HadoopFileSystem
from instep.sources.scratch import materialize


def write_report(lines: DataFrame, path: str) -> None:
    """Write a sorted DataFrame's ``line`` column to a new directory, one file per range partition.

    Trailing spaces are trimmed, and a line feed inside a value starts a new line.
    """
    line = col("line")
    text = when(line.contains("\n"), regexp_replace(line, " +\n", "\n")).otherwise(line)
    lines.select(rtrim(text)).write.text(path, lineSep="\n")


def append_lines(spark: SparkSession, path: str, lines: Sequence[str]) -> None:
    """Append a small number of lines to a report as a new part file."""
    fs = HadoopFileSystem(spark)
    last_part = max((int(name.split("-")[1]) for name in fs.names(path)), default=-1)
    text = "".join(f"{line.rstrip(' ')}\n" for line in lines)
    fs.create_text(posixpath.join(path, f"part-{last_part + 1:05d}-end-c000.txt"), text)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report into a DataFrame with ``line_no`` and ``line`` columns."""
    lines = spark.read.text(path, lineSep="\n").select(
        regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
        .cast("bigint")
        .alias("_part"),
        regexp_extract("_metadata.file_name", r"-c(\d+)\.txt", 1)
        .cast("bigint")
        .alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_serial"),
        col("value").alias("line"),
    )
    materialized_df = materialize(lines, compact=True)
    return number_ranges(
        materialized_df, ["_part", "_file", "_split"], "_serial", "line_no"
    )
