"""Run records and text reports (listings) for the comment sync.

::

    <records>/<run>-<id>/{ledger,quarantine,totals}   one folder per run attempt
    <records>/_prepared/<run>-<fingerprint>.json      points to an attempt that is ready to publish
    <records>/<run>.json                              points to the attempt that completed the run
    <listings>/<run>/part-*.txt                       published when the run completes
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from instep.jobs.records import RunRecord
from instep.plans import reports
from instep.plans.comments import get_failed_attempts, build_named_change_log
from instep.plans.run import Run, RunRefused
from instep.session import run_concurrently
from instep.sources.files import HadoopFileSystem, generate_unique_name
from instep.sources.listing import append_lines, read_report, write_report
from instep.sources.schemas import PERSON_PAIR_KEY

# The message reported for a missing run mode, and the maximum length of any other error message.
NO_MODE_MESSAGE = "No run mode provided."
FAILURE_LENGTH = 200

logger = logging.getLogger(__name__)


class RunLog:
    """Stores a record of each run and writes a listing to ``listing_folder``, if set.

    The footer includes the duration and all counts if ``verbose`` is set or the run's user is
    ``verbose_account``.
    """

    def __init__(
        self,
        spark: SparkSession,
        records_folder: str,
        listing_folder: str | None = None,
        verbose: bool = False,
        verbose_account: str | None = None,
    ):
        self.spark = spark
        self.records_folder = records_folder
        self.listing_folder = listing_folder
        self.verbose = verbose
        self.verbose_account = verbose_account
        self._files = HadoopFileSystem(spark)

    @property
    def lists_runs(self) -> bool:
        return self.listing_folder is not None

    def record(self, path: str) -> RunRecord:
        return RunRecord(self.spark, path, PERSON_PAIR_KEY)

    def new_record(self, run: Run) -> RunRecord:
        return self.record(
            posixpath.join(self.records_folder, generate_unique_name(run.label))
        )

    def finished(self, run: Run) -> RunRecord | None:
        """Return the run's record, or None if the run has not completed."""
        marker = self._marker(run)
        if not self._files.exists(marker):
            return None
        return self.record(self._files.read_json(marker)["record"])

    def note_prepared(
        self, run: Run, fingerprint: str, outputs: dict[str, Any]
    ) -> None:
        """Save a manifest of the fully staged ``record``, ``listing`` and other outputs."""
        with suppress(FileExistsError):
            self._files.create_json(self._note(run, fingerprint), outputs)

    def prepared(self, run: Run, fingerprint: str) -> dict[str, Any] | None:
        """Return a previous attempt's outputs for this ``fingerprint``, if they still exist."""
        if not self._files.exists(self._note(run, fingerprint)):
            return None
        outputs = self._files.read_json(self._note(run, fingerprint))
        paths = filter(None, (outputs["record"], outputs["listing"]))
        return outputs if all(map(self._files.exists, paths)) else None

    def write_reports(
        self, run: Run, record: RunRecord, identities: DataFrame
    ) -> str | None:
        """Write the quarantine and totals from the record's ledger, and stage the listing body."""
        run_concurrently(
            self.spark,
            lambda: record.store(
                "quarantine", get_failed_attempts(record.ledger, identities)
            ),
            lambda: record.store("totals", record.ledger.control_totals()),
        )
        return self._write_hidden(self._lines(run, record)) if self.lists_runs else None

    def finish(
        self, run: Run, record: RunRecord, hidden_listing: str | None = None
    ) -> RunRecord:
        """Publish the listing with its footer, if not yet published, and mark the run complete."""
        if self.lists_runs and not self._files.exists(self._listing(run.label)):
            staging_path = hidden_listing or self._write_hidden(
                self._lines(run, record)
            )
            footer = reports.render_footer_lines(
                record.totals, run, self._is_verbose(run)
            )
            append_lines(self.spark, staging_path, footer)
            self._files.reveal(staging_path, self._listing(run.label))
        self._files.create_json(self._marker(run), {"record": record.path})
        return record

    def read_listing(self, run: Run) -> DataFrame:
        return read_report(self.spark, self._listing(run.label))

    @contextmanager
    def listing_failures(self, run: Run) -> Iterator[None]:
        """Write a failure listing if the enclosed block raises, then re-raise the exception."""
        try:
            yield
        except Exception as error:
            if self.lists_runs:
                self._list_failure(run, error)
            raise

    def _list_failure(self, run: Run, error: Exception) -> None:
        is_mode_missing = isinstance(error, RunRefused) and error.status == "missing"
        error_message = f"{run.job} ERROR: {str(error)[:FAILURE_LENGTH]}"
        try:
            lines = reports.build_aborted_listing(
                self.spark, run, NO_MODE_MESSAGE if is_mode_missing else error_message
            )
            name = generate_unique_name(f"{run.label}-failed")
            self._files.reveal(self._write_hidden(lines), self._listing(name))
        except Exception:
            logger.exception("could not list the failure of %s", run.label)

    def _is_verbose(self, run: Run) -> bool:
        user = run.user or self.spark.sparkContext.sparkUser()
        return self.verbose or user.upper() == (self.verbose_account or "").upper()

    def _lines(self, run: Run, record: RunRecord) -> DataFrame:
        changes = build_named_change_log(record.ledger)
        return reports.build_listing_body(
            changes, record.quarantine, record.totals, run
        )

    def _write_hidden(self, report: DataFrame) -> str:
        path = self._listing(generate_unique_name("_unfinished"))
        write_report(reports.render_sorted_lines(report), path)
        return path

    def _listing(self, name: str) -> str:
        return posixpath.join(self.listing_folder, name)

    def _note(self, run: Run, fingerprint: str) -> str:
        return posixpath.join(
            self.records_folder, "_prepared", f"{run.label}-{fingerprint}.json"
        )

    def _marker(self, run: Run) -> str:
        return posixpath.join(self.records_folder, f"{run.label}.json")
