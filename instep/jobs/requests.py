"""Jobs that apply staff insert and delete requests to the comments table.

Each job updates the snapshot table in ``<folder>/comments``, which is shared with the sync, and
writes its change log and quarantine table to a new folder under ``<folder>/runs``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from instep.functions.dates import local_timestamp_literal
from instep.jobs.records import RunRecord
from instep.operators import changes
from instep.operators.checks import DELETE, INSERT, Check, label_failures, split_rejects
from instep.operators.sizes import has_small_inputs
from instep.plans.requests import REQUEST_CHECKS, REQUEST_ORDER
from instep.plans.run import Run
from instep.session import run_concurrently
from instep.sources.files import generate_unique_name
from instep.sources.schemas import PERSON_PAIR_KEY
from instep.sources.scratch import materialize, write_table
from instep.sources.snapshots import StagedSnapshot, SnapshotTable


@dataclass(frozen=True)
class BatchResult:
    """The outputs of a request batch, all read back from storage."""

    comments: DataFrame
    log: DataFrame
    quarantine: DataFrame | None = None


def validate_requests(
    requests: DataFrame, checks: Sequence[Check], folder: str
) -> tuple[DataFrame, DataFrame]:
    """Validate and write the requests in a single pass, returning the valid and rejected rows.

    Each request goes to exactly one partition: ``verdict=valid`` or ``verdict=rejected``.
    """
    verdict = when(col("failed_check").isNull(), "valid").otherwise("rejected")
    labelled = label_failures(requests, checks).withColumn("verdict", verdict)
    labelled.write.partitionBy("verdict").parquet(folder)
    stored = requests.sparkSession.read.schema(labelled.schema).parquet(folder)
    is_valid = col("verdict") == "valid"
    return stored.where(is_valid).select(*requests.columns), stored.where(
        ~is_valid
    ).drop("verdict")


class RequestBatch:
    """Applies a batch of requests to the comments table.

    ``initial_comments`` is used until the first snapshot is published. Batches are idempotent:
    resubmitting under the same run changes nothing and returns the original result.
    """

    def __init__(self, initial_comments: DataFrame, folder: str, run: Run):
        self._spark = initial_comments.sparkSession
        self._run = run
        self._record = posixpath.join(folder, "runs", generate_unique_name(run.label))
        self._head = SnapshotTable(
            self._spark, posixpath.join(folder, "comments")
        ).head()
        self._comments = self._head.read_or(initial_comments)

    def delete(self, requests: DataFrame) -> BatchResult:
        """Apply only the delete requests. The log has one row per deleted key."""
        if previous_result := self._earlier_outcome("deletes"):
            return previous_result
        deletes = requests.where(col("action") == DELETE)
        remaining, deleted = changes.delete_matching(
            self._comments, deletes, PERSON_PAIR_KEY
        )
        staged, log = run_concurrently(
            self._spark,
            lambda: self._head.replace(remaining),
            lambda: self._store("log", deleted),
        )
        return BatchResult(self._publish(staged, "deletes"), log)

    def insert(self, requests: DataFrame) -> BatchResult:
        """Apply only the insert requests. Inserted rows are logged with the run's start time."""
        if previous_result := self._earlier_outcome("inserts"):
            return previous_result
        inserts = requests.where(col("action") == INSERT).distinct()
        valid, rejects = split_rejects(inserts, REQUEST_CHECKS)
        with_audit = self._stamp(valid, local_timestamp_literal(self._run.started))
        _, inserted = changes.insert_if_absent(
            self._comments, with_audit, PERSON_PAIR_KEY, REQUEST_ORDER
        )
        log, quarantine = self._store_both(inserted, rejects)
        rows = log.select(*self._comments.columns)
        if not self._head.written:
            rows = self._comments.unionByName(rows)
        return BatchResult(
            self._publish(self._head.append(rows), "inserts"), log, quarantine
        )

    def apply_in_order(self, requests: DataFrame) -> BatchResult:
        """Apply all requests as if run sequentially, logging those that changed the table."""
        if previous_result := self._earlier_outcome("requests"):
            return previous_result
        deduplicated = requests.distinct()
        if not has_small_inputs(deduplicated):
            # Several steps read the requests, so materialize them to avoid repeating the shuffle.
            deduplicated = materialize(deduplicated)
        valid, rejects = split_rejects(deduplicated, REQUEST_CHECKS)
        with_audit = self._stamp(valid, col("requested_ts"))
        effective = changes.effective_changes(
            self._comments, with_audit, PERSON_PAIR_KEY, REQUEST_ORDER
        )
        log, quarantine = self._store_both(effective, rejects)
        updated = changes.apply_changes(
            self._comments, log, PERSON_PAIR_KEY, REQUEST_ORDER
        )
        return BatchResult(
            self._publish(self._head.replace(updated), "requests"), log, quarantine
        )

    def _publish(self, staged: StagedSnapshot, operation: str) -> DataFrame:
        return staged.publish(
            {operation: self._run.label, "record": self._record}
        ).read()

    def _earlier_outcome(self, operation: str) -> BatchResult | None:
        for snapshot in self._head.table.history():
            if snapshot.origin.get(operation) == self._run.label:
                record = RunRecord(
                    self._spark, snapshot.origin["record"], PERSON_PAIR_KEY
                )
                quarantine = record.quarantine if record.has("quarantine") else None
                return BatchResult(snapshot.read(), record.read("log"), quarantine)
        return None

    def _stamp(self, requests: DataFrame, ts: Column) -> DataFrame:
        return changes.add_audit_columns(
            requests, ts, col("user_id"), lit(self._run.user)
        )

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return write_table(df, posixpath.join(self._record, name))

    def _store_both(self, log: DataFrame, rejects: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            self._spark,
            lambda: self._store("log", log),
            lambda: self._store("quarantine", rejects),
        )
