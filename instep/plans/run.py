"""Batch run metadata and run mode resolution."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    trim,
    when,
)

from instep.sources.schemas import PARAM_DEFS, RUN_PARAMS
from instep.sources.tables import Tables

# The sync job's name in the parameter tables, and the number of its run mode parameter.
SYNC_JOB = "SYNC"
MODE_PARAMETER = "01"


class Mode(Enum):
    """Run mode. Audit is a dry run that computes and reports changes; only update publishes."""

    AUDIT = "A"
    UPDATE = "U"


class RunRefused(RuntimeError):
    """Raised when a run's mode is missing, ambiguous or invalid. There is no default mode."""

    def __init__(self, message: str, status: str = "missing"):
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class Run:
    """Metadata identifying a run. Every row it inserts is stamped with ``user`` and ``started``.

    ``user`` defaults to the session user. ``ended`` overrides the end time shown in reports,
    which defaults to the current time. ``step`` identifies one step of a multi-step run.
    """

    number: int
    user: str | None = None
    job: str = SYNC_JOB
    started: datetime = field(default_factory=datetime.now)
    ended: datetime | None = None
    step: int | None = None

    @property
    def label(self) -> str:
        """The identifier used for the run's record and listing."""
        return f"{self.job}-{self.number}" + (
            "" if self.step is None else f".{self.step}"
        )

    def end_time(self) -> datetime:
        return self.ended or datetime.now()


def resolve_run_params(
    run_params: DataFrame,
    param_defs: DataFrame,
    job: str = SYNC_JOB,
    param_no: str = MODE_PARAMETER,
) -> DataFrame:
    """Resolve the mode of each run of ``job``.

    The status is ``ok``, ``missing``, ``ambiguous`` or ``invalid``. A run needs exactly one match
    between a parameter value and its definition. Both sides are aggregated before the join, so
    duplicates multiply the match count instead of causing join fan-out.
    """
    is_job = col("job") == job
    is_mode_param = col("param_no") == param_no
    params_by_run = (
        run_params.where(is_job & col("run_no").isNotNull())
        .groupBy("job", "run_no")
        .agg(
            count_if(is_mode_param).alias("_entered"),
            F.min(when(is_mode_param, trim("param_value"))).alias("_value"),
        )
    )
    defs_by_job = (
        param_defs.where(is_job & is_mode_param)
        .groupBy("job")
        .agg(count("*").alias("_defined"), F.min("description").alias("_description"))
    )

    match_count = col("_entered") * coalesce("_defined", lit(0))
    status = (
        when(match_count == 0, "missing")
        .when(match_count > 1, "ambiguous")
        .when(col("_value").isin([mode.value for mode in Mode]), "ok")
        .otherwise("invalid")
    )
    return params_by_run.join(broadcast(defs_by_job), "job", "left").select(
        "run_no",
        match_count.alias("matches"),
        status.alias("status"),
        when(status == "ok", col("_value")).alias("run_mode"),
        when(status == "ok", col("_description")).alias("description"),
    )


def _read_resolved_runs(tables: Tables, job: str) -> DataFrame:
    return resolve_run_params(tables.read(RUN_PARAMS), tables.read(PARAM_DEFS), job)


def mode_of(tables: Tables, run: Run) -> Mode:
    """Look up a run's mode. Raise ``RunRefused`` if missing, ambiguous or invalid."""
    row = (
        _read_resolved_runs(tables, run.job).where(col("run_no") == run.number).first()
    )
    status = row["status"] if row else "missing"
    if status != "ok":
        raise RunRefused(f"the run mode of {run.label} is {status}", status)
    return Mode(row["run_mode"])


def get_latest_run_number(tables: Tables, mode: Mode, job: str = SYNC_JOB) -> int:
    """Return the highest run number of ``job`` whose mode resolves to ``mode``."""
    runs = _read_resolved_runs(tables, job).where(col("run_mode") == mode.value)
    run_number = runs.agg(F.max("run_no")).first()[0]
    if run_number is None:
        raise RunRefused(f"no run of {job} has the mode {mode.value!r}")
    return run_number
