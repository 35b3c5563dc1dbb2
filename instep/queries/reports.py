"""Control totals and reports for a run that is planned but not executed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from instep.operators.ordering import systematic_sample
from instep.plans import reports
from instep.plans.comments import get_failed_attempts, build_named_change_log, plan_sync
from instep.plans.reconcile import ChangeLedger
from instep.queries.common import DEFAULT_RUN, read_sync_inputs
from instep.sources import listing
from instep.sources.schemas import PERSON_PAIR_KEY
from instep.sources.scratch import materialize, work_folder

SAMPLE_STEP = 100


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's insert, delete and error counts for operator sign-off."""
    return plan_sync(
        read_sync_inputs(spark, data_dir), DEFAULT_RUN
    ).ledger.control_totals()


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of a run's changes, numbered in report order."""
    ledger = plan_sync(
        read_sync_inputs(spark, data_dir), DEFAULT_RUN, named=True
    ).ledger
    return reports.order_changes(build_named_change_log(ledger))


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fixed-width report of a run's changes."""
    return reports.number_lines(_build_detail_entries(spark, data_dir))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detail report as text files for distribution before a run, and read them back."""
    report_dir = work_folder(spark, "detail-report")
    listing.write_report(
        reports.render_sorted_lines(_build_detail_entries(spark, data_dir)), report_dir
    )
    return listing.read_report(spark, report_dir)


def _build_detail_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = (
        plan_sync(read_sync_inputs(spark, data_dir), DEFAULT_RUN, named=True)
        .stored()
        .ledger
    )
    return reports.build_detail_report(
        build_named_change_log(ledger), ledger.control_totals(), DEFAULT_RUN
    )


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fixed-width report of a run's failed attempts."""
    inputs = read_sync_inputs(spark, data_dir)
    ledger = ChangeLedger(
        materialize(plan_sync(inputs, DEFAULT_RUN).ledger.rejects), PERSON_PAIR_KEY
    )
    failures = get_failed_attempts(ledger, inputs.identities)
    return reports.number_lines(
        reports.build_error_report(failures, ledger.control_totals())
    )


def control_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the verbose control report with a run's duration, timestamps and counts."""
    return reports.build_numbered_control_report(
        control_totals(spark, data_dir), DEFAULT_RUN
    )


def change_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample every hundredth change per action and term for manual review before an update."""
    changes = plan_sync(
        read_sync_inputs(spark, data_dir), DEFAULT_RUN
    ).ledger.change_log()
    strata = ["action", "term_code"]
    sort_keys = ["person_id", "level_code", "comment_text"]
    sample = systematic_sample(changes, strata, sort_keys, SAMPLE_STEP)
    return sample.select(*strata, "position", *sort_keys, "stratum_size")
