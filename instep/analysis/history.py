"""Withdrawal version history analysis and control totals for reconciling transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, max_by, when

from instep.operators.ordering import with_previous
from instep.operators.skew import salted_join
from instep.operators.versions import get_latest_versions
from instep.plans.people import join_effective_levels
from instep.sources.schemas import PERSON_TERM_KEY


def withdrawal_revisions(withdrawals: DataFrame) -> DataFrame:
    """Compare each withdrawal version after the first with the previous version.

    ``kind`` indicates whether the date stayed the ``same`` or was ``set``, ``cleared`` or
    ``moved``. ``out_of_order`` flags versions entered before their predecessor.
    """
    compare_cols = ["seq_no", "eff_date", "activity_ts"]
    date = col("eff_date")
    previous = col("previous")
    change_type = (
        when(date.eqNullSafe(previous["eff_date"]), "same")
        .when(previous["eff_date"].isNull(), "set")
        .when(date.isNull(), "cleared")
        .otherwise("moved")
    )
    return (
        with_previous(withdrawals, PERSON_TERM_KEY, ["seq_no"], compare_cols)
        .where(previous.isNotNull())
        .select(
            *PERSON_TERM_KEY,
            "seq_no",
            "eff_date",
            previous["seq_no"].alias("previous_seq_no"),
            previous["eff_date"].alias("previous_date"),
            datediff(date, previous["eff_date"]).alias("shift_days"),
            change_type.alias("kind"),
            (col("activity_ts") < previous["activity_ts"])
            .eqNullSafe(True)
            .alias("out_of_order"),
        )
    )


def withdrawals_at_term_end(withdrawals: DataFrame, terms: DataFrame) -> DataFrame:
    """Compare each withdrawal as of its term's end date with its latest version."""
    term_end_dates = terms.select("term_code", "end_date").dropna()
    asof_seq_no = when(
        col("activity_ts").cast("date") <= col("end_date"), col("seq_no")
    )
    status = (
        when(col("seq_no_then").isNull(), "unrecorded")
        .when(col("date_then").eqNullSafe(col("date_now")), "same")
        .otherwise("changed")
    )
    return (
        salted_join(withdrawals, term_end_dates, ["term_code"])
        .groupBy(*PERSON_TERM_KEY)
        .agg(
            F.max(asof_seq_no).alias("seq_no_then"),
            max_by("eff_date", asof_seq_no).alias("date_then"),
            F.max("seq_no").alias("seq_no_now"),
            max_by("eff_date", "seq_no").alias("date_now"),
        )
        .withColumn("status", status)
    )


def withdrawals_by_term_and_level(
    withdrawals: DataFrame, levels: DataFrame
) -> DataFrame:
    """Count current withdrawals by term and effective level (null if no level is in effect)."""
    latest = get_latest_versions(withdrawals, PERSON_TERM_KEY, "seq_no").select(
        *PERSON_TERM_KEY,
        col("eff_date").isNull().alias("undated"),
        (col("versions") > 1).alias("revised"),
    )
    return (
        join_effective_levels(latest, levels, "left")
        .groupBy("term_code", "level_code")
        .agg(
            count("*").alias("persons"),
            count_if("undated").alias("undated"),
            count_if("revised").alias("revised"),
        )
    )
