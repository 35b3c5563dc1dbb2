"""Required columns for each input table. Additional columns are allowed."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table name and its declared columns, mapped to their Spark types."""

    name: str
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


def _table(name: str, **columns: str) -> TableSchema:
    return TableSchema(name, columns)


WITHDRAWALS = _table(
    "withdrawals",
    person_id="bigint",
    term_code="string",
    seq_no="bigint",
    eff_date="date",
)
COMMENTS = _table(
    "transcript_comments",
    person_id="bigint",
    level_code="string",
    term_code="string",
    comment_text="string",
    user_id="string",
    activity_ts="timestamp_ntz",
)
IDENTITIES = _table(
    "identities",
    person_id="bigint",
    external_id="string",
    last_name="string",
    first_name="string",
    change_ind="string",
)
LEVELS = _table(
    "study_levels", person_id="bigint", term_code_eff="string", level_code="string"
)
RUN_PARAMS = _table(
    "run_params", job="string", run_no="bigint", param_no="string", param_value="string"
)
PARAM_DEFS = _table("param_defs", job="string", param_no="string", description="string")

SYNC_INPUTS = (WITHDRAWALS, COMMENTS, IDENTITIES, LEVELS, RUN_PARAMS, PARAM_DEFS)

# History queries and streaming jobs need the withdrawal entry timestamp; the sync does not.
TIMED_WITHDRAWALS = _table(
    "withdrawals", **WITHDRAWALS.columns, activity_ts="timestamp_ntz"
)
TERM_CODES = _table(
    "term_codes", term_code="string", start_date="date", end_date="date"
)
LEVEL_CODES = _table("level_codes", level_code="string")
REQUESTS = _table(
    "comment_requests",
    request_id="bigint",
    action="string",
    person_id="bigint",
    level_code="string",
    term_code="string",
    comment_text="string",
    user_id="string",
    requested_ts="timestamp_ntz",
)
COMMENT_LABELS = _table(
    "comment_reviews",
    review_id="bigint",
    comment_text="string",
    about_withdrawal="boolean",
)

# Schemas for records created at intake, keyed by the name of the table each one extends.
INTAKE_SCHEMAS = {
    IDENTITIES.name: _table("intake_identities", **IDENTITIES.columns),
    LEVELS.name: _table("intake_levels", **LEVELS.columns),
    COMMENTS.name: _table("intake_comments", **COMMENTS.columns),
}
DUPLICATE_REVIEWS = _table(
    "duplicate_reviews",
    person_id="bigint",
    other_person_id="bigint",
    same_student="boolean",
)

ORDERS = _table("orders", o_orderkey="bigint", o_orderstatus="string")
ORDER_LINES = _table(
    "lineitem", l_orderkey="bigint", l_linenumber="int", l_linestatus="string"
)
EVENTS = _table(
    "events",
    event_id="bigint",
    ts="timestamp_ntz",
    user_id="bigint",
    event_type="string",
)

# Comments are grouped by person-term; deletes and merges match on the full composite key.
PERSON_TERM_KEY = ("person_id", "term_code")
PERSON_PAIR_KEY = ("person_id", "level_code", "term_code", "comment_text")
PERSON_PAIR = ("person_id", "other_person_id")
