"""Fixed-width detail, error and control reports for a run.

A report is an unordered DataFrame with one row per line, so reports can be unioned in any order.
Rows are sorted once, when they are numbered or written, and only then formatted as padded lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    lit,
    posexplode,
    rpad,
    substring,
    when,
)

from instep.functions.dates import format_timestamp
from instep.operators.ordering import number_rows
from instep.operators.skew import repeat_rows_in_order
from instep.plans.run import Run

# Listing layout: (column, heading, width) for each field, followed by the truncation limits.
REPORT_FIELDS = (
    ("action", "Transaction", 13),
    ("display_name", "Student Name", 32),
    ("external_id", "Student D#", 12),
    ("term_code", "Term Code", 11),
    ("level_code", "Level Code", 13),
    ("comment_text", "Transcript Comment", 32),
)
SHOW_NULL_COLUMNS = ("term_code", "level_code", "comment_text")
SEPARATOR_WIDTH = 110
COMMENT_LENGTH = 30
ERROR_LENGTH = 255
LABEL_WIDTH = 37

SEPARATOR_LINE = "-" * SEPARATOR_WIDTH
HEADING = "".join(heading.ljust(width) for _, heading, width in REPORT_FIELDS)

DETAIL_SECTION = 1
ERROR_SECTION = 2
CONTROL_SECTION = 3

# Block order within a section: header lines from 0, the body, then closing lines from _CLOSING.
_BODY, _CLOSING = 100, 200
_SORT_KEYS = (
    "action",
    "display_name",
    "term_code",
    "person_id",
    "level_code",
    "comment_text",
    "external_id",
)


def change_order() -> list[Column]:
    """Return the sort order: deletes before inserts, then name, term descending, tiebreakers."""
    return [
        desc_nulls_last(column) if column == "term_code" else asc_nulls_last(column)
        for column in _SORT_KEYS
    ]


def _line_order() -> list[Column]:
    return [asc("section"), asc("block"), *change_order()]


def order_changes(changes: DataFrame) -> DataFrame:
    """Add each change's ``position`` in report order."""
    return number_rows(changes, change_order())


def union_reports(*reports: DataFrame) -> DataFrame:
    """Union reports or report sections into a single report."""
    return reduce(DataFrame.unionByName, reports)


def number_lines(report: DataFrame) -> DataFrame:
    """Number and format the report's lines, returning ``section``, ``line_no`` and ``line``."""
    entries = number_rows(report, _line_order(), "line_no")
    return entries.select("section", "line_no", _format_line().alias("line"))


def render_sorted_lines(report: DataFrame) -> DataFrame:
    """Return the report's formatted lines in order, ready to be written.

    An error is listed once per attempt, and a sort sends identical rows to one partition. To avoid
    skew, error rows are deduplicated before the sort and expanded again afterwards.
    """
    is_error = col("section") == ERROR_SECTION
    errors = (
        report.where(is_error).groupBy(*report.columns).agg(count("*").alias("copies"))
    )
    entries = union_reports(
        report.where(~is_error).withColumn("copies", lit(1)), errors
    )
    lines = entries.orderBy(*_line_order()).select(
        _format_line().alias("line"), "copies"
    )
    return repeat_rows_in_order(lines, "copies")


def _build_fixed_lines(
    totals: DataFrame, section: int, lines: Sequence[Column | str], first_block: int = 0
) -> DataFrame:
    """Build one report entry for each of ``lines``, or none if the totals row was filtered out."""
    exploded = totals.select(posexplode(array(*map(lit, lines))).alias("block", "line"))
    return exploded.selectExpr(
        f"{section} AS section",
        f"block + {first_block} AS block",
        *(f"NULL AS {column}" for column in (*_SORT_KEYS, "error")),
        "line",
    )


def _build_body(df: DataFrame, section: int) -> DataFrame:
    """Build one report entry per row. Its line is formatted later from its fields and ``error``."""
    return df.selectExpr(
        f"{section} AS section",
        f"{_BODY} AS block",
        *_SORT_KEYS,
        "error",
        "NULL AS line",
    )


def _format_field(column: str, width: int) -> Column:
    value = (
        coalesce(column, lit("NULL")) if column in SHOW_NULL_COLUMNS else col(column)
    )
    if column == "comment_text":
        value = substring(value, 1, COMMENT_LENGTH)
    return rpad(value, width, " ")


def _format_line() -> Column:
    """Format an entry as text. Null fields outside ``SHOW_NULL_COLUMNS`` take no width."""
    fields = [_format_field(column, width) for column, _, width in REPORT_FIELDS]
    return coalesce("line", concat_ws("", *fields, substring("error", 1, ERROR_LENGTH)))


def _format_labelled_value(label: str, value: Column | str) -> Column:
    return concat_ws("", lit(label), lit(value).cast("string"))


def build_detail_report(changes: DataFrame, totals: DataFrame, run: Run) -> DataFrame:
    """Build a header and one line per change, or one notice if there are no changes or errors."""
    has_activity = col("processed") + col("errors") > 0
    no_records_line = f"No record is processed by {run.job}".ljust(SEPARATOR_WIDTH, "-")
    header_lines = [
        when(has_activity, SEPARATOR_LINE).otherwise(no_records_line),
        when(has_activity, HEADING),
        when(has_activity, SEPARATOR_LINE),
    ]
    return union_reports(
        _build_fixed_lines(totals, DETAIL_SECTION, header_lines).where(
            col("line").isNotNull()
        ),
        _build_body(changes.withColumn("error", lit("")), DETAIL_SECTION),
    )


def build_error_report(failures: DataFrame, totals: DataFrame) -> DataFrame:
    """Build a title, one line per failed attempt and a separator. Empty if nothing failed."""
    totals_with_errors = totals.where(col("errors") > 0)
    title = "The following records have errors:".ljust(SEPARATOR_WIDTH, "-")
    return union_reports(
        _build_fixed_lines(totals_with_errors, ERROR_SECTION, [title]),
        _build_body(failures, ERROR_SECTION),
        _build_fixed_lines(
            totals_with_errors, ERROR_SECTION, [SEPARATOR_LINE], _CLOSING
        ),
    )


def build_control_report(
    totals: DataFrame, run: Run, verbose: bool = False
) -> DataFrame:
    """Build the footer for operator sign-off. ``verbose`` prepends timings and detailed counts."""
    end_time = run.end_time()
    start_text = format_timestamp(run.started)
    end_text = format_timestamp(end_time)
    elapsed_seconds = Decimal(
        f"{(end_time - run.started).total_seconds():.2f}"
    ).normalize()
    metrics = {
        "Total Time Consumed in seconds:": f"{elapsed_seconds:f}",
        "Started at:": start_text,
        "Finished at:": end_text,
        "Total Records Inserted:": col("inserted"),
        "Total Records Deleted:": col("deleted"),
        "Total Records w Error/Not Processed:": col("errors"),
    }
    metric_lines = [
        _format_labelled_value(f"{run.job} {label.ljust(LABEL_WIDTH)}", value)
        for label, value in metrics.items()
    ]
    footer = [
        SEPARATOR_LINE,
        f"CONTROL REPORT FOR {run.job} RUN",
        f"JOB RUN: {run.number}",
        _format_labelled_value("Processed: ", col("processed")),
        _format_labelled_value("Errors: ", col("errors")),
        f"{run.job} Started at: {start_text}",
        f"{run.job} Ended at: {end_text}",
    ]
    return _build_fixed_lines(
        totals, CONTROL_SECTION, metric_lines + footer if verbose else footer
    )


def build_numbered_control_report(totals: DataFrame, run: Run) -> DataFrame:
    """Build a standalone, numbered verbose control report. Its fixed lines need no sort."""
    lines = build_control_report(totals, run, verbose=True)
    return lines.select(
        "section", (col("block") + 1).cast("bigint").alias("line_no"), "line"
    )


def build_listing_body(
    changes: DataFrame, failures: DataFrame, totals: DataFrame, run: Run
) -> DataFrame:
    """Build the detail and error sections, which are known before the run publishes."""
    return union_reports(
        build_detail_report(changes, totals, run), build_error_report(failures, totals)
    )


def render_footer_lines(
    totals: DataFrame, run: Run, verbose: bool = False
) -> list[str]:
    """Collect the control report's dozen or so lines in order. The end time defaults to now."""
    entries = (
        build_control_report(totals, run, verbose).select("block", "line").collect()
    )
    return [entry.line for entry in sorted(entries)]


def build_aborted_listing(spark: SparkSession, run: Run, message: str) -> DataFrame:
    """Build the listing for an aborted run: the error message and a footer without counts."""
    null_totals = spark.range(1).select(
        lit(None).alias("processed"), lit(None).alias("errors")
    )
    return union_reports(
        _build_fixed_lines(null_totals, DETAIL_SECTION, [message]),
        build_control_report(null_totals, run),
    )
