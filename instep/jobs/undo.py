"""Roll back a published run using its journal of deleted and inserted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from instep.jobs.sync import SyncJob
from instep.operators.diff import table_diff
from instep.operators.skew import repeat_rows, salted_join
from instep.plans.run import Run
from instep.sources.schemas import COMMENTS
from instep.sources.snapshots import Snapshot


class UndoRefused(RuntimeError):
    """Raised when a run cannot be rolled back safely. The target is left unchanged."""


def apply_journal(df: DataFrame, journal: DataFrame) -> DataFrame:
    """Revert the journaled changes by removing inserted rows and restoring deleted rows.

    A sync only inserts a row if no identical row is retained, so the anti-join removes exactly
    the inserted rows.
    """
    inserted = journal.where(col("undo") == "remove").select(*df.columns)
    deleted = journal.where(col("undo") == "restore").select(*df.columns, "copies")
    remaining = salted_join(df, inserted, df.columns, "left_anti")
    return remaining.unionByName(repeat_rows(deleted, "copies"))


def undo_run(job: SyncJob, run: Run) -> Snapshot:
    """Restore the target to its state before ``run``, which must be the last to have changed it.

    The restored table is staged first and published only if it equals the run's input. Watermarks
    and other snapshot metadata are rolled back along with the rows.
    """
    head = job.target.head()
    if head.origin.get("run") != run.label:
        raise UndoRefused(
            f"the current version of the target was not published by {run.label}"
        )
    record = job.log.record(head.origin["record"])
    if not record.has("journal"):
        raise UndoRefused(f"{run.label} kept no journal")
    restored = head.replace(
        apply_journal(job.tables_at(head).read(COMMENTS), record.journal)
    )

    previous = job.target.at(head.version - 1)
    if not table_diff(
        job.inputs_at(previous).read(COMMENTS), restored.read()
    ).isEmpty():
        raise UndoRefused(f"the journal of {run.label} does not lead back to its input")
    return restored.with_notes_of(previous).publish({"undone": run.label})
