"""Streaming jobs for withdrawal versions, which arrive late and out of order.

Static tables are read as of job startup. Restart a job to pick up new identities or levels;
it resumes from the next batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    make_dt_interval,
    max_by,
    when,
)

from instep.functions.dates import (
    date_text,
    matches_date_pattern,
    local_timestamp_literal,
)
from instep.operators.skew import prefilter_by_join_keys, salted_join
from instep.operators.versions import filter_current_rows
from instep.plans.comments import SyncInputs, comment_for, payload_of, plan_sync
from instep.plans.people import join_effective_levels
from instep.plans.run import Run
from instep.plans.terms import CURRENT_TERMS, Terms
from instep.session import run_concurrently
from instep.sources.schemas import (
    COMMENTS,
    IDENTITIES,
    LEVELS,
    PERSON_TERM_KEY,
    WITHDRAWALS,
)
from instep.sources.tables import Tables
from instep.streaming.feeds import FeedJob
from instep.streaming.stores import KeyedTable, AffectedKeys

BACKDATED_THRESHOLD_DAYS = 30
COMMENT_DEADLINE_HOURS = 168

_LATEST_SCHEMA = f"{WITHDRAWALS.ddl}, versions bigint"
_REJECTS_SCHEMA = f"{COMMENTS.ddl}, error string"


def _with_initial_version_count(stream_df: DataFrame) -> DataFrame:
    return stream_df.select(
        *WITHDRAWALS.columns, lit(1).cast("bigint").alias("versions")
    )


def _reduce_to_latest(versions_df: DataFrame) -> DataFrame:
    """Aggregate to the latest version per person-term. Associative, so it can run incrementally."""
    return versions_df.groupBy(*PERSON_TERM_KEY).agg(
        F.max("seq_no").alias("seq_no"),
        max_by("eff_date", "seq_no").alias("eff_date"),
        F.sum("versions").alias("versions"),
    )


def _upsert_latest(table: KeyedTable, df: DataFrame, batch_id: int) -> AffectedKeys:
    """Upsert an aggregated batch, keeping each key's latest version, and return the affected keys."""
    affected = table.touched(df.select(*PERSON_TERM_KEY))
    table.upsert(
        batch_id, affected, _reduce_to_latest(table.lookup(affected).unionByName(df))
    )
    return affected


class LatestVersionsJob(FeedJob):
    """Maintains the latest withdrawal and the version count for each person-term."""

    def __init__(self, stream_df: DataFrame, output_dir: str):
        super().__init__(_with_initial_version_count(stream_df), output_dir)
        self.latest = self.keyed_table("latest", _LATEST_SCHEMA, PERSON_TERM_KEY)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return _reduce_to_latest(batch_df)

    def store(self, df: DataFrame, batch_id: int) -> None:
        _upsert_latest(self.latest, df, batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()


class CommentSyncJob(FeedJob):
    """Keeps comments in sync with the withdrawals received so far.

    Each affected person-term is reconciled against its *initial* comments. Using the previous
    batch's result would let a version that is later superseded delete a correct comment, making
    the result depend on batch boundaries. The initial comments are version 1 of the ``comments``
    table, so any retention policy must keep that version.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        tables: Tables,
        output_dir: str,
        run: Run,
        terms: Terms = CURRENT_TERMS,
    ):
        super().__init__(
            _with_initial_version_count(stream_df.where(terms.contain())), output_dir
        )
        self._tables = tables.require(COMMENTS, IDENTITIES, LEVELS)
        self._run = run
        self.latest = self.keyed_table("latest", _LATEST_SCHEMA, PERSON_TERM_KEY)
        self.comments = self.keyed_table("comments", COMMENTS.ddl, PERSON_TERM_KEY)
        self.quarantine = self.keyed_table(
            "quarantine", _REJECTS_SCHEMA, PERSON_TERM_KEY
        )
        self.comments.start_with(tables.read(COMMENTS))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return _reduce_to_latest(batch_df)

    def store(self, df: DataFrame, batch_id: int) -> None:
        affected = _upsert_latest(self.latest, df, batch_id)
        inputs = SyncInputs(
            withdrawals=self.latest.lookup(affected),
            comments=self.comments.lookup(affected, version=1),
            identities=prefilter_by_join_keys(
                self._tables.read(IDENTITIES), df, ["person_id"]
            ),
            levels=self._tables.read(LEVELS),
        )
        plan = plan_sync(inputs, self._run).stored()
        rejects_df = plan.ledger.rejects.select(*COMMENTS.columns, "error")
        run_concurrently(
            self.spark,
            lambda: self.comments.upsert(batch_id, affected, plan.table),
            lambda: self.quarantine.upsert(batch_id, affected, rejects_df),
        )

    def result(self) -> DataFrame:
        return self.comments.read()


class ProposedCommentsJob(FeedJob):
    """Generates a comment per version and effective level, recording why any cannot be posted.

    The ``status`` is ``ready``, ``no_identity``, ``no_level`` or ``null_level``.
    """

    _SCHEMA = (
        "person_id bigint, term_code string, seq_no bigint, level_code string, "
        "external_id string, comment_text string, status string"
    )

    def __init__(
        self,
        stream_df: DataFrame,
        tables: Tables,
        output_dir: str,
        terms: Terms = CURRENT_TERMS,
    ):
        super().__init__(
            stream_df.where(terms.contain()).select(*WITHDRAWALS.columns), output_dir
        )
        self._tables = tables.require(IDENTITIES, LEVELS)
        self.ready = self.table("ready", self._SCHEMA)
        self.held = self.table("held", self._SCHEMA)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        identities_df = (
            prefilter_by_join_keys(
                filter_current_rows(self._tables.read(IDENTITIES)),
                batch_df,
                ["person_id"],
            )
            .groupBy("person_id")
            .agg(F.min("external_id").alias("external_id"), lit(True).alias("_known"))
        )
        status = (
            when(col("_known").isNull(), "no_identity")
            .when(col("term_code_eff").isNull(), "no_level")
            .when(col("level_code").isNull(), "null_level")
            .otherwise("ready")
        )
        with_levels_df = join_effective_levels(
            batch_df, self._tables.read(LEVELS), "left"
        )
        return salted_join(
            with_levels_df, identities_df, ["person_id"], "left", like=batch_df
        ).select(
            *PERSON_TERM_KEY,
            "seq_no",
            "level_code",
            "external_id",
            comment_for(date_text(col("eff_date"))).alias("comment_text"),
            status.alias("status"),
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        is_ready = col("status") == "ready"
        run_concurrently(
            self.spark,
            lambda: self.ready.append(batch_id, df.where(is_ready)),
            lambda: self.held.append(batch_id, df.where(~is_ready)),
        )

    def result(self) -> DataFrame:
        return self.ready.read().union(self.held.read())


class DailyCountsJob(FeedJob):
    """Maintains control totals by entry day, updating past days as late rows arrive.

    With one row per day the state stays small, so this is a plain streaming aggregation.
    """

    output_mode = "update"

    def __init__(
        self, stream_df: DataFrame, output_dir: str, terms: Terms = CURRENT_TERMS
    ):
        entry_day = col("activity_ts").cast("date")
        counts_df = stream_df.groupBy(entry_day.alias("entry_day")).agg(
            count("*").alias("versions"),
            count_if(terms.contain()).alias("in_scope"),
            count_if(col("eff_date").isNull()).alias("undated"),
            count_if(datediff(entry_day, "eff_date") > BACKDATED_THRESHOLD_DAYS).alias(
                "backdated"
            ),
        )
        super().__init__(counts_df, output_dir)
        self.totals = self.table("totals", counts_df.schema.toNullable().toDDL())

    def store(self, df: DataFrame, batch_id: int) -> None:
        updated_days_df = df.select(col("entry_day").alias("_day"))
        is_updated = col("entry_day").eqNullSafe(col("_day"))
        self.totals.rewrite(
            batch_id,
            lambda existing_df: existing_df.join(
                updated_days_df, is_updated, "left_anti"
            ).unionByName(df),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class OverdueCommentsJob(FeedJob):
    """Flags withdrawal versions whose comment was not on the transcript by the deadline.

    Both streams are merged into one event table, ``sightings``. For each person, term and date it
    holds one row per version and one for the earliest comment. Alerts for the affected keys are
    recomputed after every batch, so a late-arriving comment that met the deadline retracts its alert.
    An alert is raised as soon as its version arrives; :meth:`due` excludes those not yet overdue.
    """

    _DATE = (*PERSON_TERM_KEY, "payload")
    _ALERTS_SCHEMA = (
        "person_id bigint, term_code string, payload string, seq_no bigint, "
        "deadline timestamp_ntz, first_comment_ts timestamp_ntz"
    )

    def __init__(
        self,
        withdrawals: DataFrame,
        comments: DataFrame,
        output_dir: str,
        terms: Terms = CURRENT_TERMS,
        hours: int = COMMENT_DEADLINE_HOURS,
    ):
        version_events_df = withdrawals.select(
            *PERSON_TERM_KEY,
            date_text(col("eff_date")).alias("payload"),
            "seq_no",
            "activity_ts",
        )
        comment_events_df = comments.select(
            *PERSON_TERM_KEY,
            payload_of(col("comment_text")).alias("payload"),
            "activity_ts",
        )
        events_df = version_events_df.unionByName(
            comment_events_df, allowMissingColumns=True
        ).where(
            terms.contain()
            & col("activity_ts").isNotNull()
            & matches_date_pattern(col("payload"))
        )
        super().__init__(events_df, output_dir)
        self._hours = hours
        self.sightings = self.keyed_table(
            "sightings", events_df.schema.toDDL(), self._DATE
        )
        self.alerts = self.keyed_table("alerts", self._ALERTS_SCHEMA, self._DATE)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self._DATE, "seq_no").agg(
            F.min("activity_ts").alias("activity_ts")
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        affected = self.sightings.touched(df.select(*self._DATE).distinct())
        merged_df = self.reduce(self.sightings.lookup(affected).unionByName(df))
        run_concurrently(
            self.spark,
            lambda: self.sightings.upsert(batch_id, affected, merged_df),
            lambda: self.alerts.upsert(batch_id, affected, self._late(merged_df)),
        )

    def _late(self, events_df: DataFrame) -> DataFrame:
        is_version = col("seq_no").isNotNull()
        event_time = col("activity_ts")
        deadline = event_time + make_dt_interval(hours=lit(self._hours))
        versions_df = events_df.where(is_version).withColumn("deadline", deadline)
        comments_df = events_df.where(~is_version).select(
            *self._DATE, event_time.alias("first_comment_ts")
        )
        return (
            salted_join(versions_df, comments_df, self._DATE, "left")
            .where(~(col("first_comment_ts") <= col("deadline")).eqNullSafe(True))
            .select(*self._DATE, "seq_no", "deadline", "first_comment_ts")
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("payload")

    def due(self, now: datetime) -> DataFrame:
        """Return the alerts whose deadline has passed."""
        return self.result().where(col("deadline") < local_timestamp_literal(now))
