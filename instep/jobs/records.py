"""Outputs of a reconciliation run: the run record and, in update mode, a new table snapshot."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from instep.operators.skew import salted_join
from instep.plans.reconcile import ChangeLedger, Reconciliation
from instep.plans.run import Mode
from instep.sources.files import HadoopFileSystem
from instep.sources.scratch import materialize, write_table
from instep.sources.snapshots import StagedSnapshot, Snapshot


@dataclass(frozen=True)
class RunRecord:
    """A folder with a run's ``ledger``, ``quarantine``, ``totals`` and optional ``journal``."""

    spark: SparkSession
    path: str
    match: tuple[str, ...]
    _tables: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        self._tables[name] = write_table(
            df, posixpath.join(self.path, name), compact=True
        )
        return self._tables[name]

    def store_ledger(self, plan: Reconciliation) -> Reconciliation:
        """Write the plan's ledger to this record and return a plan backed by the stored copy."""
        return plan.stored(lambda df: self.store("ledger", df))

    def has(self, name: str) -> bool:
        return HadoopFileSystem(self.spark).exists(posixpath.join(self.path, name))

    def read(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(
                posixpath.join(self.path, name)
            )
        return self._tables[name]

    @property
    def ledger(self) -> ChangeLedger:
        return ChangeLedger(self.read("ledger"), self.match)

    @property
    def quarantine(self) -> DataFrame:
        return self.read("quarantine")

    @property
    def totals(self) -> DataFrame:
        return self.read("totals")

    @property
    def journal(self) -> DataFrame:
        return self.read("journal")


def draft_snapshot(
    head: Snapshot, plan: Reconciliation, mode: Mode
) -> StagedSnapshot | None:
    """Stage the next snapshot after ``head``. Return None in audit mode or if nothing changed.

    For a partitioned table, only partitions with deletes or inserts are rewritten, so the run's
    scope must cover whole partitions.
    """
    changes = plan.ledger.change_log()
    if mode is not Mode.UPDATE or changes.isEmpty():
        return None
    if not head.written or head.partition_by is None:
        return head.replace(plan.table)
    partitions = materialize(changes.select(head.partition_by).distinct())
    df = salted_join(plan.covered, partitions, partitions.columns, "left_semi")
    return head.replace_partitions(
        df.select(*plan.staying.columns), head.partitions_of(partitions)
    )
