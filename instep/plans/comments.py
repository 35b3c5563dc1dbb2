"""Withdrawal sync: each person-term's comment should contain its latest withdrawal date.

The default sync assumes it owns all comments in a term. Any comment without the correct date is
stale, even if unrelated to withdrawals, and causes the person-term's other comments to be deleted
too. :data:`CONSERVATIVE_SYNC_SPEC` only deletes incorrect withdrawal comments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from instep.functions.dates import (
    date_text,
    date_text_code,
    local_timestamp_literal,
    parse_date,
)
from instep.functions.text import add_prefix, remove_prefix
from instep.operators.bloom import split_by_bloom_filter
from instep.operators.changes import add_audit_columns
from instep.operators.checks import Check
from instep.operators.diff import stale_rows
from instep.operators.sizes import has_small_inputs
from instep.operators.skew import many_to_many_join, prefilter_by_join_keys, repeat_rows
from instep.operators.versions import get_latest_versions
from instep.plans.people import (
    NAME,
    attach_identity,
    count_current_identities,
    with_display_name,
    join_effective_levels,
    expand_by_identity,
    with_report_names,
)
from instep.plans.reconcile import ChangeLedger, Reconciliation, SyncSpec, reconcile
from instep.plans.run import Run
from instep.plans.terms import CURRENT_TERMS, Terms, read_tables_for_terms
from instep.sources import schemas
from instep.sources.schemas import PERSON_PAIR_KEY, PERSON_TERM_KEY
from instep.sources.scratch import materialize
from instep.sources.splits import rebalance_input_splits
from instep.sources.tables import Tables

# Text that precedes the date in a withdrawal comment.
WITHDRAWAL_PREFIX = "Withdrawal Date "

NAMED_COMMENT_COLUMNS = ("person_id", *NAME, "level_code", "term_code", "comment_text")


def payload_of(text: Column) -> Column:
    """Extract the part of a comment that is compared with the withdrawal date."""
    return remove_prefix(text, WITHDRAWAL_PREFIX)


def comment_for(payload: Column) -> Column:
    """The comment for a written date. An undated withdrawal gets the prefix alone."""
    return add_prefix(payload, WITHDRAWAL_PREFIX)


DEFAULT_SYNC_SPEC = SyncSpec(
    keys=PERSON_TERM_KEY,
    version="seq_no",
    value="eff_date",
    text="comment_text",
    match=PERSON_PAIR_KEY,
    render=date_text,
    extract=payload_of,
    compose=comment_for,
    encode=date_text_code,
    whole_group=True,
)
CONSERVATIVE_SYNC_SPEC = replace(
    DEFAULT_SYNC_SPEC,
    whole_group=False,
    deletable=lambda text: text.startswith(WITHDRAWAL_PREFIX),
)

NOT_NULL_CHECKS = (
    Check("null_person", "person_id", message="person_id is null"),
    Check("null_level", "level_code", message="level_code is null"),
    Check("null_term", "term_code", message="term_code is null"),
)


def build_lookup_checks(tables: Tables) -> tuple[Check, ...]:
    """Build checks that a comment's term and level codes exist in their lookup tables."""
    tables.require(schemas.TERM_CODES, schemas.LEVEL_CODES)
    return (
        Check("unknown_term", "term_code", tables.read(schemas.TERM_CODES)),
        Check("unknown_level", "level_code", tables.read(schemas.LEVEL_CODES)),
    )


@dataclass(frozen=True)
class SyncInputs:
    """Input DataFrames for a run. ``untouched`` holds out-of-scope comments to pass through."""

    withdrawals: DataFrame
    comments: DataFrame
    identities: DataFrame
    levels: DataFrame
    untouched: DataFrame | None = None

    @classmethod
    def read(cls, tables: Tables, terms: Terms = CURRENT_TERMS) -> SyncInputs:
        """Read the inputs for ``terms``, first copying tables whose input splits are too coarse."""
        required_schemas = (
            schemas.WITHDRAWALS,
            schemas.COMMENTS,
            schemas.IDENTITIES,
            schemas.LEVELS,
        )
        in_scope_dfs = read_tables_for_terms(tables, *required_schemas, terms=terms)
        return cls(
            *rebalance_input_splits(
                in_scope_dfs, [tables.as_stored(schema) for schema in required_schemas]
            ),
            untouched=tables.read(schemas.COMMENTS, ~terms.contain()),
        )


def build_expected_state(withdrawals: DataFrame) -> DataFrame:
    """Return each person-term's latest withdrawal date, formatted as the expected ``payload``."""
    latest_df = get_latest_versions(withdrawals, PERSON_TERM_KEY, "seq_no")
    return latest_df.select(
        *PERSON_TERM_KEY, date_text(col("eff_date")).alias("payload")
    )


def with_payload(comments: DataFrame) -> DataFrame:
    """Add each comment's ``payload``."""
    return comments.withColumn("payload", payload_of(col("comment_text")))


def build_observed_state(comments: DataFrame) -> DataFrame:
    """Return the person, term and ``payload`` of each existing comment."""
    return with_payload(comments).select(*PERSON_TERM_KEY, "payload")


def canonicalize_comments(comments: DataFrame) -> DataFrame:
    """Add each comment's ``parsed_date``, ``canonical_text`` and ``status``.

    The status is ``ok`` for a valid date, ``blank`` for a null payload, and ``invalid`` otherwise.
    """
    payload = col("payload")
    date = col("parsed_date")
    status = (
        when(payload.isNull(), "blank").when(date.isNull(), "invalid").otherwise("ok")
    )
    return (
        with_payload(comments)
        .withColumn("parsed_date", parse_date(payload))
        .select(
            *comments.columns,
            status.alias("status"),
            "parsed_date",
            when(status != "invalid", comment_for(date_text(date))).alias(
                "canonical_text"
            ),
        )
    )


def plan_sync(
    inputs: SyncInputs,
    run: Run,
    spec: SyncSpec = DEFAULT_SYNC_SPEC,
    checks: Sequence[Check] = (),
    named: bool = False,
    only: DataFrame | None = None,
    delete_checks: Sequence[Check] = (),
    rewriting: bool = False,
) -> Reconciliation:
    """Plan the comment sync for all persons with a current identity.

    A missing comment is inserted once per effective level, or silently skipped if there is none.
    ``checks`` run after the target's not-null constraints. ``named`` adds each person's ID and
    name to the ledger for reporting. See :func:`reconcile` for the other options.
    """

    def enrich_inserts(missing_df: DataFrame) -> DataFrame:
        attempts = col("attempts") * col("level_rows")
        inserts_df = join_effective_levels(missing_df, inputs.levels).withColumn(
            "attempts", attempts
        )
        return add_audit_columns(
            inserts_df, local_timestamp_literal(run.started), lit(run.user)
        )

    identities = inputs.identities
    if only is not None:
        identities = prefilter_by_join_keys(identities, only, ["person_id"])
    plan = reconcile(
        inputs.withdrawals,
        inputs.comments,
        spec,
        eligible=count_current_identities(identities),
        complete=enrich_inserts,
        checks=(*NOT_NULL_CHECKS, *checks),
        delete_checks=delete_checks,
        only=only,
        rewriting=rewriting,
    )
    ledger_df = plan.ledger.rows.withColumn(
        "attempts", col("attempts") * col("current_identities")
    )
    if named:
        ledger_df = with_report_names(ledger_df, inputs.identities, plan.groups)
    return replace(
        plan, ledger=replace(plan.ledger, rows=ledger_df), untouched=inputs.untouched
    )


def build_named_change_log(ledger: ChangeLedger) -> DataFrame:
    """Build the change log, with identity columns, for a plan created with ``named=True``."""
    return ledger.change_log(*NAME).select(*NAMED_COMMENT_COLUMNS, "action")


def _with_attempts_per_identity(ledger_df: DataFrame) -> DataFrame:
    """Drop the identity columns and divide ``attempts`` by the number of current identity rows."""
    return ledger_df.drop(*NAME).withColumn(
        "attempts", expr("attempts div current_identities")
    )


def insert_candidates(ledger: ChangeLedger, identities: DataFrame) -> DataFrame:
    """Return one row per missing comment and current identity, with its ``attempts`` count.

    There is one attempt per combination of withdrawal version, effective level row and identity row.
    """
    candidates_df = expand_by_identity(
        _with_attempts_per_identity(ledger.inserts), identities
    )
    return candidates_df.select(*NAMED_COMMENT_COLUMNS, "attempts")


def get_failed_attempts(ledger: ChangeLedger, identities: DataFrame) -> DataFrame:
    """Expand rejected changes to one row per attempt, matching how errors are counted and reported."""
    if not (has_small_inputs(ledger.rejects) or has_small_inputs(identities)):
        identities, _ = split_by_bloom_filter(identities, ledger.rejects, ["person_id"])
    rejected_df = with_display_name(
        attach_identity(_with_attempts_per_identity(ledger.rejects), identities)
    )
    return repeat_rows(
        rejected_df.select(
            *NAMED_COMMENT_COLUMNS, "action", "failed_check", "error", "attempts"
        ),
        "attempts",
    )


def delete_candidates(
    withdrawals: DataFrame, comments: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return each comment in a stale person-term once per current identity, with its ``attempts``.

    There is one attempt per combination of comment copy, stale payload in its group and identity row.
    """
    stale_df = stale_rows(
        build_observed_state(comments), build_expected_state(withdrawals)
    )
    stale_groups = stale_df.groupBy(*PERSON_TERM_KEY).agg(count("*").alias("attempts"))
    comment_counts = comments.groupBy(*PERSON_PAIR_KEY).agg(count("*").alias("_copies"))
    expanded_groups = expand_by_identity(stale_groups, identities)
    if not has_small_inputs(expanded_groups):
        expanded_groups = materialize(expanded_groups)
    joined_df = many_to_many_join(
        comment_counts, expanded_groups, PERSON_TERM_KEY, like_left=comments
    )
    return joined_df.select(
        *NAMED_COMMENT_COLUMNS, (col("attempts") * col("_copies")).alias("attempts")
    )
