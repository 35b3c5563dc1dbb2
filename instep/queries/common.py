"""Fixed run metadata and shared setup helpers for the predefined queries."""

from __future__ import annotations

import posixpath
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from instep.jobs.sync import SyncJob
from instep.plans.comments import SyncInputs
from instep.plans.run import Run
from instep.plans.terms import read_tables_for_terms
from instep.sources.schemas import TableSchema
from instep.sources.scratch import work_folder
from instep.sources.tables import Tables

DEFAULT_RUN = Run(
    number=1001,
    user="etl_user",
    started=datetime(2024, 1, 15, 13, 4, 5),
    ended=datetime(2024, 1, 15, 13, 4, 17),
)


def read_full_tables(
    spark: SparkSession, data_dir: str, *schemas: TableSchema
) -> list[DataFrame]:
    """Read tables from ``data_dir`` without filtering."""
    tables = Tables.in_folder(spark, data_dir).require(*schemas)
    return [tables.read(schema) for schema in schemas]


def read_tables_since_cutoff(
    spark: SparkSession, data_dir: str, *schemas: TableSchema
) -> list[DataFrame]:
    """Read tables from ``data_dir``, filtering those with a term column to the cutoff or later."""
    return read_tables_for_terms(Tables.in_folder(spark, data_dir), *schemas)


def read_sync_inputs(spark: SparkSession, data_dir: str) -> SyncInputs:
    """Read the inputs for a regular sync run from ``data_dir``."""
    return SyncInputs.read(Tables.in_folder(spark, data_dir))


def create_sync_job(
    spark: SparkSession, data_dir: str, listed: bool = False, **options: Any
) -> SyncJob:
    """Create a sync job on ``data_dir`` with a new target and, if ``listed``, listing directory."""
    work_dir = work_folder(spark, "sync")
    listing_dir = posixpath.join(work_dir, "listings") if listed else None
    return SyncJob.in_folder(
        Tables.in_folder(spark, data_dir), work_dir, listing_dir, **options
    )
