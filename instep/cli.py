"""Command-line interface. Run ``python -m instep <command> --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from instep.jobs.backfill import TERMS_PER_STEP, run_backfill
from instep.jobs.in_place import sync_in_place
from instep.jobs.incremental import run_incremental
from instep.jobs.merge import merge_persons
from instep.jobs.records import RunRecord
from instep.jobs.repair import repair_levels
from instep.jobs.runlog import RunLog
from instep.jobs.sync import SyncJob
from instep.jobs.undo import UndoRefused, undo_run
from instep.plans.comments import (
    CONSERVATIVE_SYNC_SPEC,
    DEFAULT_SYNC_SPEC,
    build_lookup_checks,
)
from instep.plans.run import SYNC_JOB, Mode, Run, RunRefused
from instep.plans.terms import CUTOFF_TERM, Terms
from instep.queries import analysis, maintenance, reports, runs, steps, streams
from instep.session import build_session
from instep.sources import schemas
from instep.sources.database import Database, UnexpectedCounts
from instep.sources.scratch import materialize
from instep.sources.tables import SchemaMismatch, Tables, table_path
from instep.streaming import requests, withdrawals
from instep.streaming.feeds import FeedJob, read_feed

STREAMS = (
    "comments",
    "latest",
    "proposals",
    "daily-counts",
    "overdue",
    "intake",
    "requested-keys",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the :mod:`instep.queries` modules, keyed by name."""
    return {
        name: function
        for module in (runs, steps, reports, maintenance, analysis, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(args: argparse.Namespace) -> Run:
    return Run(args.run, args.user, args.job)


def _sync_options(tables: Tables, args: argparse.Namespace) -> dict[str, Any]:
    return {
        "spec": CONSERVATIVE_SYNC_SPEC if args.cautious else DEFAULT_SYNC_SPEC,
        "checks": build_lookup_checks(tables) if args.check_lookups else (),
        "delete_checks": build_lookup_checks(tables) if args.check_deletes else (),
    }


def _tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    tables = (Tables.in_catalog if args.catalog else Tables.in_folder)(
        spark, args.inputs
    )
    for name, _, source in (override.partition("=") for override in args.table):
        tables = tables.replacing(name, source)
    return tables


def _build_sync_job(
    spark: SparkSession, args: argparse.Namespace, **options: Any
) -> SyncJob:
    tables = _tables(spark, args)
    options = {"by_term": args.by_term, **_sync_options(tables, args), **options}
    return SyncJob.in_folder(tables, args.store, **options)


def _print_totals(record: RunRecord) -> None:
    print(json.dumps({**record.totals.first().asDict(), "record": record.path}))


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the sync in the mode configured for this run in the parameter tables."""
    job = _build_sync_job(
        spark,
        args,
        listing_folder=args.listings,
        by_term=args.by_term or bool(args.incremental),
        verbose=args.verbose,
        verbose_account=args.verbose_account,
        terms=Terms(since=args.cutoff),
        new_extract=args.new_extract,
        journal=True,
    )
    run = _run(args)
    overlap = timedelta(days=args.overlap)
    if args.incremental:
        _print_totals(
            run_incremental(job, run, job.mode_of(run), args.incremental, overlap)
        )
    else:
        _print_totals(job.submit(run))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a range of past terms in steps, skipping completed terms."""
    terms = Terms(args.since, args.before)
    summary = run_backfill(
        _build_sync_job(spark, args), _run(args), terms, args.terms_per_step
    )
    summary.orderBy("term_code").show(1000)


def _undo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the run that published the current version of the comments."""
    job = _build_sync_job(spark, args, new_extract=args.new_extract)
    print(json.dumps({"version": undo_run(job, _run(args)).version}))


def _repair_levels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find comments with the correct date but the wrong level. Use --update to fix them."""
    mode = Mode.UPDATE if args.update else Mode.AUDIT
    terms = Terms(since=args.cutoff)
    _print_totals(
        repair_levels(_tables(spark, args), args.store, _run(args), mode, terms)
    )


def _merge_persons(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge each student's duplicate person records and publish the student tables."""
    print(
        json.dumps({"tables": merge_persons(_tables(spark, args), args.store).folder})
    )


def _sync_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the sync against a live database and commit or roll back the transaction."""
    database = Database(
        spark, **json.loads(args.connection.read_text(encoding="utf-8"))
    )
    log = RunLog(spark, args.records, args.listings, args.verbose, args.verbose_account)
    lookup_schemas = {
        schema.name: schema for schema in (schemas.TERM_CODES, schemas.LEVEL_CODES)
    }
    options = _sync_options(
        Tables(spark, lambda name: materialize(database.read(lookup_schemas[name]))),
        args,
    )
    _print_totals(
        sync_in_place(database, _run(args), log, Terms(since=args.cutoff), **options)
    )


def _build_feed_job(spark: SparkSession, args: argparse.Namespace) -> FeedJob:
    tables = Tables.in_folder(spark, args.inputs)
    folder = args.store

    def read_stream(
        schema: schemas.TableSchema = schemas.TIMED_WITHDRAWALS,
    ) -> DataFrame:
        return read_feed(spark, table_path(args.inputs, schema.name), schema)

    match args.name:
        case "comments":
            return withdrawals.CommentSyncJob(
                read_stream(), tables, folder, Run(0, args.user)
            )
        case "latest":
            return withdrawals.LatestVersionsJob(read_stream(), folder)
        case "proposals":
            return withdrawals.ProposedCommentsJob(read_stream(), tables, folder)
        case "daily-counts":
            return withdrawals.DailyCountsJob(read_stream(), folder)
        case "overdue":
            return withdrawals.OverdueCommentsJob(
                read_stream(), read_stream(schemas.COMMENTS), folder
            )
        case "intake":
            return requests.RequestIngestionJob(read_stream(schemas.REQUESTS), folder)
        case _:
            comments = tables.read(schemas.COMMENTS)
            return requests.RequestedKeysJob(
                read_stream(schemas.REQUESTS), comments, folder
            )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the available data from a streaming source, once or continuously."""
    job = _build_feed_job(spark, args)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a predefined query, or write the full result as Parquet."""
    result = discover_queries()[args.name](spark, args.inputs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=120)


def _build_parser() -> argparse.ArgumentParser:
    run_opts, rule_opts, storage_opts, report_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    run_opts.add_argument("--run", type=int, required=True, help="the run's number")
    run_opts.add_argument(
        "--user", help="stamped on new comments; by default the session's user"
    )
    run_opts.add_argument(
        "--job", default=SYNC_JOB, help="the job's name in the parameter tables"
    )
    rule_opts.add_argument(
        "--cautious", action="store_true", help="delete only wrong withdrawal dates"
    )
    rule_opts.add_argument(
        "--check-lookups", action="store_true", help="insert no unknown codes"
    )
    rule_opts.add_argument(
        "--check-deletes", action="store_true", help="delete no unknown codes"
    )
    storage_opts.add_argument(
        "--inputs", required=True, help="folder of <table>.parquet inputs"
    )
    storage_opts.add_argument(
        "--catalog", action="store_true", help="--inputs is a catalog namespace"
    )
    storage_opts.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=SOURCE",
        help="take one input from another path or catalog table",
    )
    storage_opts.add_argument(
        "--store", required=True, help="folder of the target and the run records"
    )
    report_opts.add_argument(
        "--listings", required=True, help="folder of the text listings"
    )
    report_opts.add_argument(
        "--verbose", action="store_true", help="list the duration and each count"
    )
    report_opts.add_argument(
        "--verbose-account", help="do so for all runs by this user"
    )
    report_opts.add_argument(
        "--cutoff", default=CUTOFF_TERM, help="the first term that may change"
    )
    sync_opts = argparse.ArgumentParser(
        add_help=False, parents=[run_opts, rule_opts, storage_opts]
    )
    sync_opts.add_argument(
        "--by-term", action="store_true", help="store a new target by term"
    )

    parser = argparse.ArgumentParser(prog="instep")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable, *parents: argparse.ArgumentParser):
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(action=action)
        return subparser

    sync = add_command("sync", _sync, sync_opts, report_opts)
    undo = add_command("undo", _undo, sync_opts)
    sync.add_argument(
        "--incremental",
        metavar="FIRST_MARK",
        type=datetime.fromisoformat,
        help="sync only what was entered since the stored mark, or at first since this time",
    )
    sync.add_argument(
        "--overlap",
        metavar="DAYS",
        type=float,
        default=0,
        help="with --incremental, look this far behind the mark for rows that arrived late",
    )
    for subparser in (sync, undo):
        subparser.add_argument(
            "--new-extract",
            action="store_true",
            help="the run starts from the comments in --inputs, not from the published ones",
        )
    backfill = add_command("backfill", _backfill, sync_opts)
    backfill.add_argument("--since", help="the first term of the range")
    backfill.add_argument(
        "--before", default=CUTOFF_TERM, help="the first term after the range"
    )
    backfill.add_argument("--terms-per-step", type=int, default=TERMS_PER_STEP)

    repair = add_command("repair-levels", _repair_levels, run_opts, storage_opts)
    repair.add_argument(
        "--update", action="store_true", help="publish the repaired comments"
    )
    repair.add_argument(
        "--cutoff", default=CUTOFF_TERM, help="the first term that may change"
    )
    add_command("merge-persons", _merge_persons, storage_opts)

    database = add_command(
        "sync-database", _sync_database, run_opts, rule_opts, report_opts
    )
    database.add_argument(
        "--connection", type=Path, required=True, help="JSON file with the url"
    )
    database.add_argument("--records", required=True, help="folder of the run records")

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inputs", required=True, help="folder of <table>.parquet feeds"
    )
    stream.add_argument("--store", required=True, help="folder of the stream's tables")
    stream.add_argument("--user", help="stamped on new comments")
    stream.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query.add_argument(
        "--inputs", required=True, help="folder of <table>.parquet inputs"
    )
    query.add_argument("--out", help="new folder for the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if the run, its inputs or a rollback fail validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("instep").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (RunRefused, SchemaMismatch, UndoRefused, UnexpectedCounts) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0
