"""Resumable backfill that syncs a range of past terms in steps."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from instep.jobs.sync import SyncJob
from instep.operators.checks import DELETE, INSERT
from instep.plans.run import Mode, Run
from instep.plans.terms import Terms, get_earliest_terms, read_tables_for_terms
from instep.sources.schemas import COMMENTS, WITHDRAWALS
from instep.sources.scratch import materialize
from instep.sources.snapshots import Snapshot

TERMS_PER_STEP = 20

logger = logging.getLogger(__name__)


def _completed_terms(snapshot: Snapshot) -> dict[str, str]:
    """Map each backfilled term to the run record path of the step that processed it."""
    return snapshot.notes.get("backfilled", {})


def backfill_steps(
    job: SyncJob, run: Run, terms: Terms, terms_per_step: int = TERMS_PER_STEP
) -> Iterator[tuple[str, ...]]:
    """Sync the pending terms in the range, yielding each step's terms once it is published.

    Progress is committed atomically with each step's rows, so no term is left partially processed.
    Partition the target by term; otherwise every step rewrites the whole table.
    """
    if job.new_extract:
        raise ValueError(
            "each step builds on the one before; take in a new extract with a sync"
        )
    tables = job.tables_at(job.target.head())
    withdrawals, comments = read_tables_for_terms(
        tables, WITHDRAWALS, COMMENTS, terms=terms
    )
    term_codes = withdrawals.select("term_code").union(comments.select("term_code"))
    distinct_terms = materialize(term_codes.distinct())
    cursor = ""

    while page := get_earliest_terms(
        distinct_terms.where(col("term_code") > cursor), terms_per_step
    ):
        head, cursor = job.target.head(), page[-1]
        step_terms = tuple(term for term in page if term not in _completed_terms(head))
        if not step_terms:
            continue
        step_run = replace(run, step=head.version + 1)
        prepared = replace(job, terms=Terms(among=step_terms)).prepare(
            step_run, Mode.UPDATE, head
        )
        newly_completed = dict.fromkeys(step_terms, prepared.record.path)
        prepared.publish(backfilled={**_completed_terms(head), **newly_completed})
        yield step_terms


def backfill_summary(job: SyncJob, terms: Terms) -> DataFrame:
    """Count deletes and inserts per term across all completed steps, along with ``rows_after``."""
    head = job.target.head()
    withdrawals, comments = read_tables_for_terms(
        job.tables_at(head), WITHDRAWALS, COMMENTS, terms=terms
    )
    tagged_dfs = [
        withdrawals.select("term_code", lit("Withdrawal").alias("fact")),
        comments.select("term_code", lit("Comment").alias("fact")),
    ]
    for path in sorted(set(_completed_terms(head).values())):
        changes = job.log.record(path).ledger.change_log().where(terms.contain())
        tagged_dfs.append(changes.select("term_code", col("action").alias("fact")))
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("term_code")
        .agg(
            count_if(col("fact") == DELETE).alias("deleted"),
            count_if(col("fact") == INSERT).alias("inserted"),
            count_if(col("fact") == "Comment").alias("rows_after"),
        )
    )


def run_backfill(
    job: SyncJob, run: Run, terms: Terms, terms_per_step: int = TERMS_PER_STEP
) -> DataFrame:
    """Backfill all pending ``terms`` and return the summary for the whole range."""
    for step_terms in backfill_steps(job, run, terms, terms_per_step):
        logger.info("backfilled the terms %s to %s", step_terms[0], step_terms[-1])
    return backfill_summary(job, terms)
