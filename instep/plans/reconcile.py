"""Two-phase reconciliation of a target table against a versioned source.

Both tables are reduced to a text *payload* per group of rows. First, target rows that differ from
the latest source version are deleted. Then, payloads missing from the *remaining* rows are
inserted, so a correct row that was deleted along with its group is reinserted.

The phases do not run sequentially. A single aggregation over both tables produces a per-group
diff that already accounts for the deletes, and all other outputs are derived from that diff.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from instep.functions.text import trimmed
from instep.operators.checks import DELETE, INSERT, Check, label_failures
from instep.operators.sizes import fits_broadcast, has_small_inputs
from instep.operators.skew import (
    SALT,
    ROW_WEIGHT,
    find_hot_keys,
    prefilter_by_join_keys,
    salted_join,
    salt_join_inputs,
    with_key_totals,
)
from instep.operators.versions import get_latest_versions
from instep.sources.scratch import materialize

ColumnTransform = Callable[[Column], Column]

# The diff and ledger add these columns, so the target must not use the same names.
RESERVED_COLUMNS = frozenset(
    "payload versions stale needed action copies attempts failed_check error".split()
)


@dataclass(frozen=True)
class SyncSpec:
    """Source-to-target mapping and comparison rules.

    Attributes:
        keys: Columns that identify a group in both tables.
        version: Source column whose highest value in a group identifies the latest version.
        value: Source column to sync to the target.
        text: Target column that holds the synced value. Rows where it is null are never deleted.
        match: Target columns that identify a logged change, including ``keys`` and ``text``.
        render: Converts a source value to a payload.
        extract: Extracts the payload from target text; must preserve nulls.
        compose: Builds a new row's text from a payload; by default the payload is used as is.
        encode: Encodes a payload as a number, which is faster to aggregate than a string. Each
            rendered payload must get a code that no other string gets; others may map to null.
        whole_group: Whether one stale row causes its entire group to be deleted.
        deletable: Predicate on the text that restricts which rows can be deleted.
        tied_versions: Whether several source rows can share the highest version; all are then used.
    """

    keys: tuple[str, ...]
    version: str
    value: str
    text: str
    match: tuple[str, ...]
    render: ColumnTransform = trimmed
    extract: ColumnTransform = trimmed
    compose: ColumnTransform | None = None
    encode: ColumnTransform | None = None
    whole_group: bool = False
    deletable: ColumnTransform | None = None
    tied_versions: bool = False

    def __post_init__(self) -> None:
        if self.whole_group and (self.deletable or self.tied_versions):
            raise ValueError(
                "a group that is replaced whole has one payload and spares no text"
            )


@dataclass(frozen=True)
class ChangeLedger:
    """A run's attempted deletes and inserts, one row per key. Used to derive logs and totals.

    In addition to the target's columns and any label columns, ``rows`` contains:

    * ``action``: ``Delete`` or ``Insert``. Deletes populate only the target's ``match`` columns.
    * ``copies``: the number of rows a delete removes. They count as one change.
    * ``attempts``: the attempt count for an insert or rejected delete. Each failure is an error.
    * ``failed_check`` and ``error``: the rejection reason, or null.
    """

    rows: DataFrame
    match: tuple[str, ...]

    @property
    def deletes(self) -> DataFrame:
        """Deletes that passed all checks."""
        return self.rows.where((col("action") == DELETE) & col("failed_check").isNull())

    @property
    def inserts(self) -> DataFrame:
        """All attempted inserts, including rejected ones."""
        return self.rows.where(col("action") == INSERT)

    @property
    def added(self) -> DataFrame:
        return self.inserts.where(col("failed_check").isNull())

    @property
    def rejects(self) -> DataFrame:
        """Deletes and inserts that failed a check."""
        return self.rows.where(col("failed_check").isNotNull())

    def change_log(self, *label_columns: str) -> DataFrame:
        """Return the ``action`` and key of each applied change."""
        applied_df = self.rows.where(col("failed_check").isNull())
        return applied_df.select("action", *self.match, *label_columns)

    def control_totals(self) -> DataFrame:
        """Count ``inserted``, ``deleted``, ``errors`` and ``processed`` in one row; zeros if empty."""
        is_rejected = col("failed_check").isNotNull()
        return self.rows.agg(
            count_if(~is_rejected & (col("action") == INSERT)).alias("inserted"),
            count_if(~is_rejected & (col("action") == DELETE)).alias("deleted"),
            coalesce(F.sum(when(is_rejected, col("attempts"))), lit(0)).alias("errors"),
            count_if(~is_rejected).alias("processed"),
        )


@dataclass(frozen=True)
class Reconciliation:
    """The result of :func:`reconcile`: retained and deleted target rows, and the change ledger.

    ``groups`` summarizes the out-of-sync groups. ``untouched`` holds any target rows that were
    outside the scope of the run.
    """

    staying: DataFrame
    removed: DataFrame
    ledger: ChangeLedger
    groups: DataFrame
    untouched: DataFrame | None = None

    @property
    def kept(self) -> DataFrame:
        """All retained target rows, including those outside the scope of the run."""
        return (
            self.staying
            if self.untouched is None
            else self.staying.unionByName(self.untouched)
        )

    @property
    def added(self) -> DataFrame:
        return self.ledger.added.select(*self.staying.columns)

    @property
    def covered(self) -> DataFrame:
        """The in-scope target rows with the planned changes applied."""
        return self.staying.unionByName(self.added)

    @property
    def table(self) -> DataFrame:
        """The full target table with the planned changes applied."""
        return self.kept.unionByName(self.added)

    def undo_journal(self) -> DataFrame:
        """Return the full rows to ``restore`` or ``remove`` on rollback, with their ``copies``."""
        to_restore = self.removed.groupBy(
            lit("restore").alias("undo"), *self.removed.columns
        )
        to_remove = self.added.select(lit("remove"), "*", lit(1))
        return to_restore.agg(count("*").alias("copies")).union(to_remove)

    def stored(
        self, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
    ) -> Reconciliation:
        """Return a copy with the ledger materialized, so that multiple outputs can reuse it."""
        return replace(
            self, ledger=replace(self.ledger, rows=materialize_fn(self.ledger.rows))
        )


def group_verdicts(source: DataFrame, target: DataFrame, spec: SyncSpec) -> DataFrame:
    """Return each group's ``payload``, ``versions`` count, and ``stale`` and ``needed`` flags.

    All rows in a group have the expected payload if and only if the minimum and maximum match it,
    so a few aggregates are enough to compare a group of any size.
    """
    text = col(spec.text)
    versions_df = source.dropna(subset=[*spec.keys, spec.version]).select(
        *spec.keys, col(spec.version).alias("_version"), col(spec.value).alias("_value")
    )
    encode = spec.encode or (lambda payload: payload)
    observed_df = target.select(
        *spec.keys, spec.extract(text).alias("_seen"), text.isNull().alias("_null")
    ).withColumn("_code", encode(col("_seen")))
    group_stats = (
        versions_df.unionByName(observed_df, allowMissingColumns=True)
        .groupBy(*spec.keys)
        .agg(
            spec.render(max_by("_value", "_version")).alias("payload"),
            count("_version").alias("versions"),
            count("_null").alias(ROW_WEIGHT),
            count("_seen").alias("_filled"),
            count("_code").alias("_coded"),
            F.min("_code").alias("_least"),
            F.max("_code").alias("_greatest"),
            count_if("_null").alias("_undeletable"),
        )
    )

    payload = col("payload")
    has_source = col("versions") > 0
    has_target = col(ROW_WEIGHT) > 0
    all_match = when(payload.isNull(), col("_filled") == 0).otherwise(
        (col("_coded") == col(ROW_WEIGHT))
        & col("_greatest").eqNullSafe(col("_least"))
        & col("_least").eqNullSafe(encode(payload))
    )
    is_stale = has_target & ~(has_source & all_match)
    # Only rows with null text remain after the deletes, and they match a null payload.
    has_retained_match = (col("_undeletable") > 0) & payload.isNull()
    needs_insert = has_source & (~has_target | (is_stale & ~has_retained_match))
    return group_stats.select(
        *spec.keys,
        "payload",
        "versions",
        ROW_WEIGHT,
        is_stale.alias("stale"),
        needs_insert.alias("needed"),
    )


def payload_verdicts(source: DataFrame, target: DataFrame, spec: SyncSpec) -> DataFrame:
    """Like :func:`group_verdicts`, but compare each distinct payload in a group separately."""
    if spec.tied_versions:
        return _diff_groups_with_ties(
            source.dropna(subset=[*spec.keys, spec.version]), target, spec
        )
    latest_df = get_latest_versions(
        source.select(*spec.keys, spec.version, spec.value), spec.keys, spec.version
    )
    value, text = col(spec.value), col(spec.text)
    expected_df = latest_df.select(
        *spec.keys, spec.render(value).alias("payload"), "versions"
    )
    observed_df = target.select(*spec.keys, spec.extract(text).alias("payload"))
    return (
        expected_df.unionByName(observed_df, allowMissingColumns=True)
        .groupBy(*spec.keys, "payload")
        .agg(
            coalesce(F.max("versions"), lit(0)).alias("versions"),
            count_if(col("versions").isNull()).alias(ROW_WEIGHT),
            (count("versions") == 0).alias("stale"),
            (count("versions") == count("*")).alias("needed"),
        )
    )


def _diff_groups_with_ties(
    source: DataFrame, target: DataFrame, spec: SyncSpec
) -> DataFrame:
    """Diff the tables by payload, treating every payload with the highest version as current."""
    payload = spec.render(col(spec.value))
    version = col(spec.version)
    combined_df = source.select(
        *spec.keys, payload.alias("payload"), version.alias("_version")
    ).union(target.select(*spec.keys, spec.extract(col(spec.text)), lit(None)))
    payload_stats = combined_df.groupBy(*spec.keys, "payload").agg(
        F.max("_version").alias("_highest"),
        count("_version").alias("_versions"),
        count_if(col("_version").isNull()).alias(ROW_WEIGHT),
    )
    aggregates = {"_latest": F.max("_highest"), "_all_versions": F.sum("_versions")}
    is_latest = (col("_highest") == col("_latest")).eqNullSafe(True)
    has_target = col(ROW_WEIGHT) > 0
    return with_key_totals(
        payload_stats, spec.keys, aggregates, find_hot_keys(combined_df, spec.keys)
    ).select(
        *spec.keys,
        "payload",
        when(is_latest, col("_all_versions")).otherwise(0).alias("versions"),
        ROW_WEIGHT,
        (has_target & ~is_latest).alias("stale"),
        (is_latest & ~has_target).alias("needed"),
    )


def reconcile(
    source: DataFrame,
    target: DataFrame,
    spec: SyncSpec,
    eligible: DataFrame | None = None,
    complete: Callable[[DataFrame], DataFrame] | None = None,
    checks: Sequence[Check] = (),
    delete_checks: Sequence[Check] = (),
    only: DataFrame | None = None,
    rewriting: bool = False,
) -> Reconciliation:
    """Plan the changes needed to sync ``target`` with ``source``. Neither table is modified.

    The diff is eagerly materialized to a scratch table; all returned DataFrames are lazy.

    Args:
        eligible: Restricts changes to groups that match this table. It must be unique on the
            ``spec.keys`` columns it contains; its other columns are copied to the ledger as labels.
        complete: Adds the target columns other than keys and text to the missing rows. It may
            drop a row, expand it into several, or scale its ``attempts``, which is initially the
            group's source version count.
        checks: Constraints on inserts. Rows that fail a check are rejected; the rest are inserted.
        delete_checks: Constraints on deletes, over ``spec.match``. Failing rows are retained, and
            if one has the expected payload, its group needs no insert. A delete is attempted once
            per combination of row copy and stale payload in its group.
        only: Distinct keys of the groups to compare. All other groups are assumed to be in sync.
        rewriting: Whether the caller needs the retained rows as well as the ledger. If so, and
            finding the rows to delete requires a shuffle, the result is materialized for both.
    """
    if conflicting_columns := RESERVED_COLUMNS.intersection(target.columns):
        raise ValueError(
            f"rename the target's columns {sorted(conflicting_columns)} for the reconciliation"
        )
    diff_df = materialize(
        _find_out_of_sync_groups(source, target, spec, eligible, only)
    )
    label_columns = (
        [] if eligible is None else [c for c in eligible.columns if c not in spec.keys]
    )
    stale_df = diff_df.where("stale")
    missing_df = diff_df.where("needed")

    should_materialize = bool(rewriting or delete_checks) and not fits_broadcast(
        stale_df
    )
    count_duplicates = should_materialize and all(
        check.column in spec.match for check in delete_checks
    )
    marked_df = _mark_deletes(target, stale_df, spec, label_columns, count_duplicates)
    if should_materialize:
        marked_df = materialize(marked_df, compact=True)
    retained_df = marked_df.where(~col("_goes")).select(*target.columns)
    deletes_df = marked_df.where("_goes").withColumn("action", lit(DELETE))
    rejected_entries = []
    if delete_checks:
        checked_df = materialize(
            label_failures(deletes_df, delete_checks), compact=True
        )
        deletes_df = checked_df.where("failed_check IS NULL")
        # Materialize the rejected rows separately so Spark's size estimate reflects how few there are.
        rejected_df = materialize(checked_df.dropna(subset="failed_check"))
        retained_df = retained_df.unionByName(rejected_df.select(*target.columns))
        satisfied_keys = rejected_df.where("_is_due").select(*spec.keys).distinct()
        missing_df = materialize(
            missing_df.join(satisfied_keys, list(spec.keys), "left_anti")
        )
        rejected_entries.append(
            _build_rejected_deletes(rejected_df, marked_df, spec, label_columns)
        )

    inserts_df = _build_inserts(missing_df, spec, label_columns, complete).select(
        lit(INSERT).alias("action"), *target.columns, *label_columns, "attempts"
    )
    ledger_df = _count_applied_deletes(
        deletes_df, ["action", *spec.match, *label_columns]
    )
    for entries_df in (label_failures(inserts_df, checks), *rejected_entries):
        ledger_df = ledger_df.unionByName(entries_df, allowMissingColumns=True)
    groups = diff_df.select(*spec.keys, ROW_WEIGHT)
    return Reconciliation(
        retained_df,
        deletes_df.select(*target.columns),
        ChangeLedger(ledger_df, spec.match),
        groups,
    )


def _find_out_of_sync_groups(
    source: DataFrame,
    target: DataFrame,
    spec: SyncSpec,
    eligible: DataFrame | None,
    only: DataFrame | None,
) -> DataFrame:
    """Return the diff rows that require a change, restricted by ``only`` and ``eligible``."""
    if only is not None:
        source, target = (
            prefilter_by_join_keys(df, only, spec.keys) for df in (source, target)
        )
    diff_fn = group_verdicts if spec.whole_group else payload_verdicts
    diff_df = diff_fn(source, target, spec).where(col("stale") | col("needed"))
    filter_dfs = [df for df in (only, eligible) if df is not None]
    if filter_dfs and not has_small_inputs(diff_df):
        # Materialize so that hot key detection samples the small diff instead of rescanning both tables.
        diff_df = materialize(diff_df)
    allowed_df = diff_df
    for filter_df in filter_dfs:
        join_keys = [key for key in spec.keys if key in filter_df.columns]
        allowed_df = salted_join(
            allowed_df, filter_df, join_keys, like=diff_df.select(*join_keys)
        )
    return allowed_df


def _mark_deletes(
    target: DataFrame,
    stale_df: DataFrame,
    spec: SyncSpec,
    label_columns: Sequence[str],
    count_duplicates: bool,
) -> DataFrame:
    """Add the ``_goes`` delete flag, plus labels and ``_is_due`` for rows that match ``stale_df``.

    With ``count_duplicates``, duplicates co-located by the join are counted in place: one row gets
    the count as ``_copies`` and the others get 0. ``_copies`` is null for uncounted rows.
    """
    text = col(spec.text)
    df = target
    join_keys = list(spec.keys)
    if not spec.whole_group:
        # Wrap the payload in a struct to make the join null-safe.
        df = df.withColumn("_payload", struct(spec.extract(text).alias("payload")))
        stale_df = stale_df.withColumn("_payload", struct("payload"))
        join_keys.append("_payload")
    diff_df = stale_df.select(
        *join_keys, "stale", "payload", "versions", *label_columns
    )
    is_shuffled = not fits_broadcast(diff_df)
    df, diff_df, join_keys = salt_join_inputs(df, diff_df, join_keys, like=stale_df)
    joined_df = df.join(diff_df, join_keys, "left")

    copy_count = lit(None).cast("bigint")
    if count_duplicates and is_shuffled:
        match_window = Window.partitionBy(
            *dict.fromkeys([*join_keys, *spec.match])
        ).orderBy(spec.text)
        is_first = row_number().over(match_window) == 1
        copy_count = when(is_first, count("*").over(match_window)).otherwise(0)
        if SALT in join_keys:
            copy_count = when(col(SALT) < 0, copy_count)

    should_delete = col("stale").isNotNull() & text.isNotNull()
    if spec.deletable:
        should_delete &= spec.deletable(text).eqNullSafe(True)
    has_expected_payload = (col("versions") > 0) & spec.extract(text).eqNullSafe(
        col("payload")
    )
    return joined_df.select(
        *target.columns,
        *label_columns,
        should_delete.alias("_goes"),
        when(col("stale"), has_expected_payload).alias("_is_due"),
        copy_count.alias("_copies"),
    )


def _count_applied_deletes(deletes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count deleted rows per key as ``copies``, shuffling only the rows not already counted."""
    copy_count = col("_copies")
    remaining_counts = (
        deletes_df.where(copy_count.isNull())
        .groupBy(*keys)
        .agg(count("*").alias("copies"))
    )
    return remaining_counts.union(
        deletes_df.where(copy_count > 0).select(*keys, copy_count)
    )


def _build_rejected_deletes(
    rejected_df: DataFrame,
    marked_df: DataFrame,
    spec: SyncSpec,
    label_columns: Sequence[str],
) -> DataFrame:
    """Build ledger entries for deletes that failed a check."""
    payload = struct(spec.extract(col(spec.text)))
    rejected_keys = materialize(rejected_df.select(*spec.keys).distinct())
    stale_payload_counts = (
        salted_join(
            marked_df.where(~col("_is_due")), rejected_keys, spec.keys, "left_semi"
        )
        .groupBy(*spec.keys)
        .agg(count_distinct(payload).alias("_stale_payloads"))
    )
    return (
        salted_join(rejected_df, stale_payload_counts, spec.keys)
        .groupBy("action", *spec.match, *label_columns, "failed_check", "error")
        .agg(F.sum("_stale_payloads").alias("attempts"))
    )


def _build_inserts(
    missing_df: DataFrame,
    spec: SyncSpec,
    label_columns: Sequence[str],
    complete: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Build the rows to insert, before any checks are applied."""
    payload = col("payload")
    inserts_df = missing_df.select(
        *spec.keys,
        (spec.compose(payload) if spec.compose else payload).alias(spec.text),
        *label_columns,
        col("versions").alias("attempts"),
    )
    return complete(inserts_df) if complete else inserts_df
