"""Move correctly dated comments to the effective study levels, which the sync never does."""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit

from instep.analysis.drift import correct_comments_by_level
from instep.functions.dates import local_timestamp_literal
from instep.jobs.records import RunRecord, draft_snapshot
from instep.operators.changes import add_audit_columns
from instep.operators.checks import DELETE, INSERT, label_failures
from instep.operators.skew import flag_matches
from instep.plans.comments import comment_for, payload_of
from instep.plans.reconcile import ChangeLedger, Reconciliation
from instep.plans.run import Mode, Run
from instep.plans.terms import CURRENT_TERMS, Terms, read_tables_for_terms
from instep.session import run_concurrently
from instep.sources.files import generate_unique_name
from instep.sources.schemas import (
    PERSON_PAIR_KEY,
    COMMENTS,
    LEVELS,
    PERSON_TERM_KEY,
    WITHDRAWALS,
)
from instep.sources.scratch import materialize, scratch_scope
from instep.sources.snapshots import SnapshotTable
from instep.sources.tables import Tables

_PERSON_TERM_LEVEL = (*PERSON_TERM_KEY, "level_code")


def plan_level_repair(
    withdrawals: DataFrame, comments: DataFrame, levels: DataFrame, run: Run
) -> Reconciliation:
    """Plan to delete comments that have the expected date but are not at an effective level.

    Each affected person-term gets a new comment at every effective level that lacks one with that
    date. Person-terms with no effective level are left unchanged. Identities are not used.
    """
    correct = materialize(correct_comments_by_level(withdrawals, comments, levels))
    misplaced = correct.where("is_misplaced")
    # Wrap in an array for a null-safe comparison, so a null payload matches a null date.
    with_payload = comments.withColumn(
        "_payload", array(payload_of(col("comment_text")))
    )
    delete_keys = misplaced.select(*_PERSON_TERM_LEVEL, array("due").alias("_payload"))
    flagged = flag_matches(with_payload, delete_keys, "_goes")
    removed = flagged.where("_goes").select(*comments.columns)

    missing = (
        misplaced.select(
            *PERSON_TERM_KEY, "due", explode("levels_in_force").alias("level_code")
        )
        .distinct()
        .join(
            correct.select(*_PERSON_TERM_LEVEL), list(_PERSON_TERM_LEVEL), "left_anti"
        )
        .select(*_PERSON_TERM_LEVEL, comment_for(col("due")).alias("comment_text"))
    )
    inserts = add_audit_columns(
        missing, local_timestamp_literal(run.started), lit(run.user)
    ).withColumns({"action": lit(INSERT), "attempts": lit(1)})
    deletes = removed.groupBy(lit(DELETE).alias("action"), *PERSON_PAIR_KEY).agg(
        count("*").alias("copies")
    )
    entries = label_failures(
        deletes.unionByName(inserts, allowMissingColumns=True), checks=()
    )
    return Reconciliation(
        staying=flagged.where(~col("_goes")).select(*comments.columns),
        removed=removed,
        ledger=ChangeLedger(entries, PERSON_PAIR_KEY),
        groups=misplaced.select(*PERSON_TERM_KEY).distinct(),
    )


def repair_levels(
    tables: Tables, folder: str, run: Run, mode: Mode, terms: Terms = CURRENT_TERMS
) -> RunRecord:
    """Repair comment levels in the sync's target table, ``<folder>/comments``, and record the run.

    The comments in ``tables`` are used until the first snapshot is published. Update mode publishes
    a new snapshot immediately, but only if rows changed, so a rerun leaves the table untouched.
    """
    spark = tables.spark
    head = SnapshotTable(spark, posixpath.join(folder, "comments")).head()
    if head.written:
        tables = tables.replacing(COMMENTS.name, head.read())
    record = RunRecord(
        spark,
        posixpath.join(folder, "runs", generate_unique_name(run.label)),
        PERSON_PAIR_KEY,
    )
    with scratch_scope(spark):
        in_scope = read_tables_for_terms(
            tables, WITHDRAWALS, COMMENTS, LEVELS, terms=terms
        )
        plan = record.store_ledger(plan_level_repair(*in_scope, run))
        plan = replace(plan, untouched=tables.read(COMMENTS, ~terms.contain()))
        staged, _ = run_concurrently(
            spark,
            lambda: draft_snapshot(head, plan, mode),
            lambda: record.store("totals", plan.ledger.control_totals()),
        )
    if staged:
        staged.publish({"repair": run.label, "record": record.path})
    return record
