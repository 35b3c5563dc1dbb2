"""Shared feed reader and micro-batch processing for the streaming jobs.

Late rows must never be dropped, so watermarks cannot be used to evict state. The jobs keep their
state in the stored tables to avoid an unbounded state store on the executors.
"""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from instep.sources.files import HadoopFileSystem
from instep.sources.schemas import TableSchema
from instep.sources.scratch import materialize, scratch_scope
from instep.sources.tables import validate_schema
from instep.streaming.stores import BatchTable, KeyedTable

MAX_BATCH_BYTES = 64 * 2**30

# Number of person buckets (directories) per term in the keyed tables.
PERSON_BUCKETS_SETTING = "spark.instep.streams.personBuckets"


def read_feed(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the declared schema.

    Existing data is validated first, since Spark would read a missing column as null.
    """
    fs = HadoopFileSystem(spark)
    if fs.names(path):
        validate_schema(spark.read.parquet(path), schema)
    if fs.is_file(path):
        # Spark treats a plain path as a directory, so a single file needs a glob pattern.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, "{" + name + "}")
    reader = spark.readStream.schema(schema.ddl).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path)


class FeedJob(ABC):
    """Base class for streams that maintain tables in ``folder``. Reuse that folder on restart."""

    output_mode = "append"

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    def table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, posixpath.join(self.folder, name), schema)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        num_buckets = int(self.spark.conf.get(PERSON_BUCKETS_SETTING, "1"))
        return KeyedTable(
            self.spark, posixpath.join(self.folder, name), schema, keys, num_buckets
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Apply the micro-batch transformations that do not depend on the stored tables."""
        return batch_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with a reduced micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query with the given trigger, e.g. ``processingTime="1 minute"``."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", posixpath.join(self.folder, "checkpoint"))
            .foreachBatch(self._take_in)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> Self:
        """Process all data available since the last checkpoint, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(materialize(self.reduce(batch_df)), batch_id)
