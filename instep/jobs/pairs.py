"""A generic source-to-target reconciliation job and its configuration for order statuses."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from instep.jobs.records import RunRecord, draft_snapshot
from instep.plans.reconcile import SyncSpec, reconcile
from instep.plans.run import Mode
from instep.session import run_concurrently
from instep.sources.files import generate_unique_name
from instep.sources.schemas import ORDER_LINES, ORDERS
from instep.sources.snapshots import SnapshotTable
from instep.sources.tables import Tables

ORDER_STATUS_SYNC = SyncSpec(
    keys=("order_key",),
    version="line_number",
    value="line_status",
    text="status",
    match=("order_key", "status"),
    tied_versions=True,
)


def sync_pair(
    source: DataFrame,
    initial_target: DataFrame,
    spec: SyncSpec,
    folder: str,
    mode: Mode,
) -> RunRecord:
    """Reconcile ``<folder>/target`` with ``source`` and record the run in ``<folder>/runs``.

    ``initial_target`` is used as the target until the first snapshot is published.
    """
    spark = source.sparkSession
    head = SnapshotTable(spark, posixpath.join(folder, "target")).head()
    record = RunRecord(
        spark, posixpath.join(folder, "runs", generate_unique_name("run")), spec.match
    )
    target = head.read_or(initial_target)
    plan = record.store_ledger(
        reconcile(source, target, spec, rewriting=mode is Mode.UPDATE)
    )
    staged, _ = run_concurrently(
        spark,
        lambda: draft_snapshot(head, plan, mode),
        lambda: record.store("totals", plan.ledger.control_totals()),
    )
    if staged:
        staged.publish({"record": record.path})
    return record


def sync_order_status(tables: Tables, folder: str, mode: Mode) -> RunRecord:
    """Sync each order's status from its highest-numbered line, keeping all statuses on a tie."""
    tables.require(ORDER_LINES, ORDERS)
    lines = tables.read(ORDER_LINES).select(
        col("l_orderkey").alias("order_key"),
        col("l_linenumber").alias("line_number"),
        col("l_linestatus").alias("line_status"),
    )
    statuses = tables.read(ORDERS).select(
        col("o_orderkey").alias("order_key"), col("o_orderstatus").alias("status")
    )
    return sync_pair(lines, statuses, ORDER_STATUS_SYNC, folder, mode)
