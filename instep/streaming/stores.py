"""Tables with exactly-once micro-batch writes.

Each table commits the latest batch ID together with its data, and skips that batch if Spark
replays it after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod

from instep.operators.sizes import has_small_inputs
from instep.operators.skew import salted_join
from instep.sources.snapshots import (
    StagedSnapshot,
    Snapshot,
    SnapshotTable,
    collect_partition_values,
)

COMPACTION_INTERVAL = 20

_BUCKET = "bucket"
_RECENT = "recent"
_IS_MARKER = "is_marker"


def _get_snapshot_if_new_batch(table: SnapshotTable, batch_id: int) -> Snapshot | None:
    head = table.head()
    return head if batch_id > head.notes.get("batch", -1) else None


class BatchTable:
    """A table that micro-batches append to or, if it is small, overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._table = SnapshotTable(spark, path, schema=schema)
        self._fold_every = fold_every

    def read(self) -> DataFrame:
        return self._table.read()

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append rows, compacting every ``fold_every`` directories of a tier into one of the next."""
        if head := _get_snapshot_if_new_batch(self._table, batch_id):
            tiers = 0
            while (head.version + 1) % self._fold_every ** (tiers + 1) == 0:
                tiers += 1
            head.append(df, absorbing=tiers * (self._fold_every - 1)).publish(
                batch=batch_id
            )

    def rewrite(
        self, batch_id: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if head := _get_snapshot_if_new_batch(self._table, batch_id):
            head.replace(transform(head.read()).hint("rebalance")).publish(
                batch=batch_id
            )


@dataclass(frozen=True)
class AffectedKeys:
    """The distinct ``keys`` affected by a batch and the buckets that contain them."""

    keys: DataFrame
    buckets: list[str]


class KeyedTable:
    """A large table that supports upserts by key. The key must include person and term.

    Each term is partitioned into ``person_buckets`` buckets, and a batch reads only those it affects.
    Choose the count so that one bucket is cheap to scan; it cannot be changed later.

    A small batch writes only to a separate delta bucket (merge-on-read): the new rows, plus a
    tombstone per key that masks its older rows. The delta is compacted into the base buckets once
    it is no longer small, or after ``fold_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        person_buckets: int = 1,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._table = SnapshotTable(
            spark, path, _BUCKET, f"{schema}, {_IS_MARKER} boolean"
        )
        self._keys = list(keys)
        self._person_buckets = person_buckets
        self._fold_every = fold_every
        head = self._table.head()
        if head.version and head.notes.get("person_buckets") != person_buckets:
            raise ValueError(
                f"{path} was not written with {person_buckets} buckets per term"
            )

    def start_with(self, df: DataFrame) -> None:
        """Publish ``df`` as version 1, unless the table is already initialised."""
        head = self._table.head()
        if head.version == 0:
            self._publish(
                head.replace(self._with_bucket(self._entries(df, is_marker=False)))
            )

    def read(self) -> DataFrame:
        head = self._table.head()
        return self._rows(head, head.partitions() - {_RECENT})

    def touched(self, keys: DataFrame) -> AffectedKeys:
        """Find the buckets for distinct ``keys``. Valid for any table with the same bucket count."""
        return AffectedKeys(
            keys, collect_partition_values(self._with_bucket(keys), _BUCKET)
        )

    def lookup(self, affected: AffectedKeys, version: int | None = None) -> DataFrame:
        """Return the rows for the affected keys at ``version``, which defaults to the latest."""
        snapshot = self._table.head() if version is None else self._table.at(version)
        return self._filter(
            self._rows(snapshot, affected.buckets), affected.keys, "left_semi"
        )

    def upsert(self, batch_id: int, affected: AffectedKeys, df: DataFrame) -> None:
        """Replace the affected keys' rows with ``df``. Affected keys missing from it are deleted."""
        head = _get_snapshot_if_new_batch(self._table, batch_id)
        if head is None:
            return
        prev_delta_df = head.read([_RECENT]).drop(_BUCKET)
        delta_df = (
            self._filter(prev_delta_df, affected.keys, "left_anti")
            .unionByName(self._entries(df, is_marker=False))
            .unionByName(
                self._entries(affected.keys, is_marker=True), allowMissingColumns=True
            )
        )
        pending_buckets = sorted({*head.notes.get("pending", []), *affected.buckets})
        delta_batches = head.notes.get("waiting", 0) + 1
        if (
            delta_batches < self._fold_every
            and has_small_inputs(affected.keys)
            and has_small_inputs(prev_delta_df)
        ):
            staged = head.replace_partitions(
                delta_df.withColumn(_BUCKET, lit(_RECENT)), [_RECENT]
            )
            self._publish(
                staged, batch=batch_id, pending=pending_buckets, waiting=delta_batches
            )
        else:
            compacted_df = self._with_bucket(
                self._overlay(head.read(pending_buckets), delta_df)
            )
            staged = head.replace_partitions(compacted_df, [*pending_buckets, _RECENT])
            self._publish(staged, batch=batch_id, pending=[], waiting=0)

    def _publish(self, staged: StagedSnapshot, **metadata: Any) -> None:
        staged.publish(person_buckets=self._person_buckets, **metadata)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        person_bucket = pmod(F.hash("person_id"), lit(self._person_buckets))
        return df.withColumn(_BUCKET, concat_ws("_", "term_code", person_bucket))

    def _rows(self, snapshot: Snapshot, buckets: Collection[str]) -> DataFrame:
        return self._overlay(snapshot.read(buckets), snapshot.read([_RECENT])).drop(
            _IS_MARKER
        )

    def _overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        unchanged_df = self._filter(
            base_df, delta_df.where(_IS_MARKER).select(*self._keys), "left_anti"
        )
        return unchanged_df.drop(_BUCKET).unionByName(
            delta_df.where(~col(_IS_MARKER)).drop(_BUCKET)
        )

    def _filter(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return salted_join(df, keys, self._keys, how).select(*df.columns)

    @staticmethod
    def _entries(df: DataFrame, is_marker: bool) -> DataFrame:
        return df.withColumn(_IS_MARKER, lit(is_marker))
