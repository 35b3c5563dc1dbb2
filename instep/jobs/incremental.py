"""Incremental sync of the person-terms that changed since the last run."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from instep.functions.dates import local_timestamp_literal
from instep.jobs.records import RunRecord
from instep.jobs.sync import SyncJob
from instep.plans.run import Mode, Run
from instep.plans.terms import Terms
from instep.session import run_concurrently
from instep.sources.schemas import COMMENTS, PERSON_TERM_KEY, TIMED_WITHDRAWALS
from instep.sources.scratch import materialize
from instep.sources.tables import Tables


def changed_keys_since(tables: Tables, terms: Terms, watermark: datetime) -> DataFrame:
    """Return person-terms with a withdrawal or comment timestamp after ``watermark``, or null.

    ``last_ts`` is the latest such timestamp. The term and timestamp predicates are pushed down to
    the scan, so files containing only older rows are skipped.
    """
    activity_ts = col("activity_ts")
    is_new = terms.contain() & (
        activity_ts.isNull() | (activity_ts > local_timestamp_literal(watermark))
    )
    withdrawals, comments = (
        tables.read(schema, is_new).select(*PERSON_TERM_KEY, "activity_ts")
        for schema in (TIMED_WITHDRAWALS, COMMENTS)
    )
    return (
        withdrawals.union(comments)
        .groupBy(*PERSON_TERM_KEY)
        .agg(F.max(activity_ts).alias("last_ts"))
    )


def run_incremental(
    job: SyncJob,
    run: Run,
    mode: Mode,
    first_mark: datetime,
    overlap: timedelta = timedelta(0),
) -> RunRecord:
    """Sync changes since the stored watermark, or since ``first_mark`` if none exists yet.

    Only affected terms are read. If the target is partitioned by term, only those are rewritten.

    An update advances the watermark to the latest timestamp seen, capped at the run's start time.
    The watermark is committed atomically with the table, so it cannot get ahead of the data.

    Late-arriving rows timestamped before the watermark are missed, as are changes to identities or
    levels alone. ``overlap`` adds a lookback window for late rows; a full run detects all changes.
    """
    if record := job.resume(run):
        return record
    head = job.target.head()
    watermark = (
        datetime.fromisoformat(head.notes["mark"])
        if "mark" in head.notes
        else first_mark
    )
    changed_keys = materialize(
        changed_keys_since(job.inputs_at(head), job.terms, watermark - overlap)
    )
    terms, max_activity_ts = run_concurrently(
        job.tables.spark,
        lambda: job.terms.narrowed_to(changed_keys),
        lambda: changed_keys.agg(F.max("last_ts")).first()[0] or watermark,
    )
    prepared = replace(job, terms=terms).prepare(
        run, mode, head, changed_keys.select(*PERSON_TERM_KEY)
    )
    if mode is Mode.AUDIT:
        return prepared.publish()
    return prepared.publish(
        mark=max(watermark, min(max_activity_ts, run.started)).isoformat()
    )
