"""Streaming jobs for the staff request queue, which has at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct

from instep.operators.checks import INSERT, label_failures, split_rejects
from instep.plans.requests import REQUEST_CHECKS, REQUEST_ORDER
from instep.session import run_concurrently
from instep.sources.schemas import PERSON_PAIR_KEY, REQUESTS
from instep.sources.tables import empty_strings_to_null
from instep.streaming.feeds import FeedJob
from instep.streaming.stores import BatchTable


class RequestIngestionJob(FeedJob):
    """Appends deduplicated requests to ``accepted``, or to ``refused`` with the failed check."""

    def __init__(self, stream_df: DataFrame, output_dir: str):
        labelled_df = label_failures(empty_strings_to_null(stream_df), REQUEST_CHECKS)
        status = coalesce("failed_check", lit("accepted")).alias("status")
        super().__init__(labelled_df.select(*REQUESTS.columns, status), output_dir)
        self.accepted = self.table("accepted", f"{REQUESTS.ddl}, status string")
        self.refused = self.table("refused", f"{REQUESTS.ddl}, status string")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def store(self, df: DataFrame, batch_id: int) -> None:
        # IDs are mostly increasing, so this lower bound lets scans skip most earlier batches' files.
        min_request_id = df.agg(F.min("request_id")).first()[0]

        def append_new_requests(table: BatchTable, incoming_df: DataFrame) -> None:
            existing_df = table.read().where(col("request_id") >= min_request_id)
            table.append(
                batch_id, incoming_df.join(existing_df, "request_id", "left_anti")
            )

        is_accepted = col("status") == "accepted"
        run_concurrently(
            self.spark,
            lambda: append_new_requests(self.accepted, df.where(is_accepted)),
            lambda: append_new_requests(self.refused, df.where(~is_accepted)),
        )

    def result(self) -> DataFrame:
        return self.accepted.read().union(self.refused.read())


class RequestedKeysJob(FeedJob):
    """Tracks whether each requested comment key should exist, based on its latest request.

    Deleted keys are kept as tombstones so that an older, late-arriving insert cannot restore them.
    The initial comment keys are stored once in the same layout to avoid a rescan in every batch.
    """

    _KEY = "person_id bigint, level_code string, term_code string, comment_text string"
    _SCHEMA = (
        f"{_KEY}, requested_ts timestamp_ntz, request_id bigint, is_present boolean, "
        "was_present boolean"
    )

    def __init__(self, stream_df: DataFrame, comments: DataFrame, output_dir: str):
        valid_df, _ = split_rejects(empty_strings_to_null(stream_df), REQUEST_CHECKS)
        is_insert = (col("action") == INSERT).alias("is_present")
        super().__init__(
            valid_df.select(*PERSON_PAIR_KEY, *REQUEST_ORDER, is_insert).dropna(),
            output_dir,
        )
        self.keys = self.keyed_table("keys", self._SCHEMA, PERSON_PAIR_KEY)
        self._starting = self.keyed_table("starting_keys", self._KEY, PERSON_PAIR_KEY)
        self._starting.start_with(comments.select(*PERSON_PAIR_KEY).dropna().distinct())

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return self._latest(batch_df.withColumn("was_present", lit(False)))

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*PERSON_PAIR_KEY)
            .agg(
                F.max(struct(*REQUEST_ORDER, "is_present")).alias("_last"),
                bool_or("was_present").alias("was_present"),
            )
            .select(*PERSON_PAIR_KEY, "_last.*", "was_present")
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        affected = self.keys.touched(df.select(*PERSON_PAIR_KEY))
        initial_df = self._starting.lookup(affected).withColumn(
            "was_present", lit(True)
        )
        requested_df = self.keys.lookup(affected).unionByName(df)
        merged_df = self._latest(
            requested_df.unionByName(initial_df, allowMissingColumns=True)
        )
        self.keys.upsert(batch_id, affected, merged_df)

    def result(self) -> DataFrame:
        return self.keys.read().select(
            *PERSON_PAIR_KEY,
            col("request_id").alias("last_request_id"),
            "was_present",
            "is_present",
        )
