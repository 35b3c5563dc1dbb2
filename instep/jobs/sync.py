"""The batch job that syncs transcript comments with withdrawals and reports the changes.

A run first stages all of its outputs: the run record, the next table snapshot and the listing.
It then publishes them, starting with the table. Runs are idempotent: a run interrupted at any
point can be completed by resubmitting it under the same run number. If all outputs were staged
and no input file has changed since, they are published without being recomputed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame

from instep.jobs.records import RunRecord, draft_snapshot
from instep.jobs.runlog import RunLog
from instep.operators.checks import Check
from instep.plans.comments import (
    CONSERVATIVE_SYNC_SPEC,
    DEFAULT_SYNC_SPEC,
    SyncInputs,
    plan_sync,
)
from instep.plans.reconcile import Reconciliation, SyncSpec
from instep.plans.run import Mode, Run, mode_of
from instep.plans.terms import CURRENT_TERMS, Terms
from instep.session import run_concurrently
from instep.sources.schemas import COMMENTS, IDENTITIES, LEVELS, WITHDRAWALS
from instep.sources.scratch import scratch_scope
from instep.sources.snapshots import StagedSnapshot, Snapshot, SnapshotTable
from instep.sources.tables import Source, Tables


@dataclass(frozen=True)
class SyncJob:
    """A comment sync job configured for one target table.

    Attributes:
        tables: The input tables. Their comments are the initial state until ``target`` is written.
        target: The snapshot table that comments are published to.
        log: The store for run records and listings.
        terms: The terms that the job may modify.
        spec: The default or conservative sync spec.
        checks: Constraints on inserts, in addition to the target's not-null constraints.
        delete_checks: Constraints on deletes. Failing rows are kept and reported as errors.
        new_extract: Whether the comments in ``tables`` are a full extract that is newer than the
            target. If so, runs start from the extract and an update overwrites the whole target.
        journal: Whether update runs also record the full rows needed for a rollback.
    """

    tables: Tables
    target: SnapshotTable
    log: RunLog
    terms: Terms = CURRENT_TERMS
    spec: SyncSpec = DEFAULT_SYNC_SPEC
    checks: Sequence[Check] = ()
    delete_checks: Sequence[Check] = ()
    new_extract: bool = False
    journal: bool = False

    @classmethod
    def in_folder(
        cls,
        tables: Tables,
        folder: str,
        listing_folder: str | None = None,
        by_term: bool = False,
        verbose: bool = False,
        verbose_account: str | None = None,
        **options: Any,
    ) -> SyncJob:
        """Create a job with its target in ``<folder>/comments``, records in ``<folder>/runs``."""
        spark = tables.spark
        target = SnapshotTable(
            spark, posixpath.join(folder, "comments"), "term_code" if by_term else None
        )
        records_folder = posixpath.join(folder, "runs")
        log = RunLog(spark, records_folder, listing_folder, verbose, verbose_account)
        return cls(tables, target, log, **options)

    def tables_at(self, snapshot: Snapshot) -> Tables:
        """Return the input tables with the comments as of ``snapshot``."""
        if not snapshot.written:
            return self.tables
        return self.tables.replacing(COMMENTS.name, snapshot.read())

    def inputs_at(self, snapshot: Snapshot) -> Tables:
        """Return the input tables for a run that starts from ``snapshot``."""
        return self.tables if self.new_extract else self.tables_at(snapshot)

    def with_extract(self, comments: Source) -> SyncJob:
        """Return a copy of the job that starts from a new extract, to pick up staff edits."""
        tables = self.tables.replacing(COMMENTS.name, comments)
        return replace(self, tables=tables, new_extract=True)

    def comments(self) -> DataFrame:
        """Return the comments currently visible to readers."""
        return self.tables_at(self.target.head()).read(COMMENTS)

    def load_target(self) -> Snapshot:
        """Publish the initial comments unchanged, unless the target has already been written."""
        head = self.target.head()
        return (
            head if head.written else head.replace(self.tables.read(COMMENTS)).publish()
        )

    def mode_of(self, run: Run) -> Mode:
        """Look up the run's mode in the parameter tables, raising an error if it has none."""
        with self.log.listing_failures(run):
            return mode_of(self.tables, run)

    def submit(self, run: Run) -> RunRecord:
        """Execute a run in its configured mode."""
        return self.execute(run, self.mode_of(run))

    def execute(self, run: Run, mode: Mode) -> RunRecord:
        """Execute a run in the given mode, unless it has already been executed."""
        return self.resume(run) or self.prepare(run, mode).publish()

    def resume(self, run: Run) -> RunRecord | None:
        """Finalize an already committed run and return its record, or None if not committed."""
        if record := self.log.finished(run):
            return record
        for snapshot in self.target.history():
            if snapshot.origin.get("run") == run.label:
                return self.log.finish(run, self.log.record(snapshot.origin["record"]))
        return None

    def prepare(
        self,
        run: Run,
        mode: Mode,
        head: Snapshot | None = None,
        scope: DataFrame | None = None,
    ) -> PreparedRun:
        """Compute and stage all of a run's outputs without publishing them.

        ``head`` is the base snapshot, and ``scope`` limits the run to the given person-terms.
        """
        with self.log.listing_failures(run), scratch_scope(self.tables.spark):
            head = head or self.target.head()
            inputs = SyncInputs.read(self.inputs_at(head), self.terms)
            fingerprint = (
                self._basis(run, head)
                if mode is Mode.UPDATE and scope is None
                else None
            )
            if fingerprint and (
                previous_attempt := self._left_prepared(run, head, fingerprint)
            ):
                return previous_attempt
            record = self.log.new_record(run)
            plan = record.store_ledger(
                plan_sync(
                    inputs,
                    run,
                    self.spec,
                    self.checks,
                    named=self.log.lists_runs,
                    only=scope,
                    delete_checks=self.delete_checks,
                    rewriting=mode is Mode.UPDATE,
                )
            )
            writes = [
                lambda: self._draft(head, plan, mode),
                lambda: self.log.write_reports(run, record, inputs.identities),
            ]
            if self.journal and mode is Mode.UPDATE:
                writes.append(lambda: record.store("journal", plan.undo_journal()))
            staged, listing, *_ = run_concurrently(self.tables.spark, *writes)
            if fingerprint and staged:
                manifest = {
                    "record": record.path,
                    "listing": listing,
                    "draft": staged.layout(),
                }
                self.log.note_prepared(run, fingerprint, manifest)
        return PreparedRun(self.log, run, record, head, staged, listing)

    def _basis(self, run: Run, head: Snapshot) -> str | None:
        """Return a fingerprint of everything an update's outputs depend on, except its start time.

        Return None if an input or a rule could change undetected, as a DataFrame can.
        """
        schemas = [WITHDRAWALS, IDENTITIES, LEVELS]
        if self.new_extract or not head.written:
            schemas.append(COMMENTS)
        input_states = [self.tables.state_of(schema) for schema in schemas]
        specs = (DEFAULT_SYNC_SPEC, CONSERVATIVE_SYNC_SPEC)
        checks = (*self.checks, *self.delete_checks)
        has_lookups = any(isinstance(check.allowed, DataFrame) for check in checks)
        if None in input_states or has_lookups or self.spec not in specs:
            return None
        user = run.user or self.tables.spark.sparkContext.sparkUser()
        rules = (
            specs.index(self.spec),
            self.terms,
            checks,
            len(self.checks),
            self.new_extract,
        )
        output_config = (
            self.target.path,
            self.target.partition_by,
            self.log.listing_folder,
        )
        dependencies = (
            input_states,
            head.version,
            user,
            rules,
            output_config,
            self.journal,
        )
        return sha256(repr(dependencies).encode()).hexdigest()

    def _left_prepared(
        self, run: Run, head: Snapshot, fingerprint: str
    ) -> PreparedRun | None:
        """Recover a fully staged but unpublished attempt with the same ``fingerprint``, if any."""
        manifest = self.log.prepared(run, fingerprint)
        if manifest is None or (staged := head.recover(manifest["draft"])) is None:
            return None
        record = self.log.record(manifest["record"])
        return PreparedRun(self.log, run, record, head, staged, manifest["listing"])

    def _draft(
        self, head: Snapshot, plan: Reconciliation, mode: Mode
    ) -> StagedSnapshot | None:
        if self.new_extract and mode is Mode.UPDATE:
            # The extract may differ from the target even where the run itself changes nothing.
            return head.replace(plan.table)
        return draft_snapshot(head, plan, mode)


@dataclass(frozen=True)
class PreparedRun:
    """A run whose outputs are staged. Discarding it leaves the published state unchanged."""

    log: RunLog
    run: Run
    record: RunRecord
    head: Snapshot
    draft: StagedSnapshot | None
    hidden_listing: str | None

    def publish(self, **notes: Any) -> RunRecord:
        """Publish the run. ``notes`` are stored as snapshot metadata, even if no rows changed."""
        if self.draft or notes:
            origin = {"run": self.run.label, "record": self.record.path}
            with self.log.listing_failures(self.run):
                (self.draft or self.head.unchanged()).publish(origin, **notes)
        return self.log.finish(self.run, self.record, self.hidden_listing)


def run_job(
    tables: Tables,
    folder: str,
    run_number: int,
    listing_folder: str,
    user: str | None = None,
) -> RunRecord:
    """The nightly entry point: resolve the run's mode, reconcile, publish and report."""
    return SyncJob.in_folder(tables, folder, listing_folder).submit(
        Run(run_number, user)
    )
