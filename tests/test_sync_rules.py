"""Test the sync rules with hand-written examples and a row-by-row reference on edge-case data."""

from collections import Counter
from dataclasses import dataclass, replace

import pytest

from instep.operators.checks import Check
from instep.plans.comments import (
    CONSERVATIVE_SYNC_SPEC,
    WITHDRAWAL_PREFIX,
    DEFAULT_SYNC_SPEC,
    SyncInputs,
    plan_sync,
)
from instep.plans.reconcile import SyncSpec, reconcile
from instep.sources.schemas import PERSON_PAIR_KEY, COMMENTS
from instep.sources.scratch import materialize
from tests.helpers import (
    APRIL,
    MARCH,
    RUN,
    SAYS_APRIL,
    SAYS_MARCH,
    collect_row_counts,
    comment,
    make_df,
    make_sample_tables,
)
from tests.odd_tables import generate_edge_case_rows


@dataclass(frozen=True)
class Example:
    """Test case for one person-term.

    ``dates`` holds the withdrawal dates in version order, and ``counts`` holds the
    expected (deletes, inserts, errors).
    """

    dates: list
    before: list
    after: list
    counts: tuple[int, int, int]
    term: str = "201510"
    levels: tuple = (("201010", "UG"),)
    change_marks: tuple = (None,)


EXAMPLES = {
    "new withdrawal": Example([MARCH], [], [SAYS_MARCH], (0, 1, 0)),
    "already in step": Example([MARCH], [SAYS_MARCH], [SAYS_MARCH], (0, 0, 0)),
    "last version wins, not last date": Example(
        [APRIL, MARCH], [SAYS_APRIL], [SAYS_MARCH], (1, 1, 0)
    ),
    "orphan comment": Example([], [SAYS_MARCH], [], (1, 0, 0)),
    "unrelated neighbour": Example(
        [MARCH], [SAYS_MARCH, "Merit list"], [SAYS_MARCH], (2, 1, 0)
    ),
    "stale copies count once": Example(
        [MARCH], [SAYS_APRIL] * 2, [SAYS_MARCH], (1, 1, 0)
    ),
    "correct copies stay": Example(
        [MARCH], [SAYS_MARCH] * 2, [SAYS_MARCH] * 2, (0, 0, 0)
    ),
    "undated withdrawal": Example([None], [], [WITHDRAWAL_PREFIX], (0, 1, 0)),
    "null comment": Example([MARCH], [SAYS_MARCH, None], [SAYS_MARCH, None], (1, 1, 0)),
    "null comment suits no date": Example([None], [None], [None], (0, 0, 0)),
    "null comment outlasts deletes": Example(
        [None], [None, "Merit list"], [None], (1, 0, 0)
    ),
    "blank comment does not": Example(
        [None], [" ", "Merit list"], [WITHDRAWAL_PREFIX], (2, 1, 0)
    ),
    "bare date": Example([MARCH], [" 05-Mar-2015 "], [" 05-Mar-2015 "], (0, 0, 0)),
    "upper-case month": Example(
        [MARCH], [WITHDRAWAL_PREFIX + "05-MAR-2015"], [SAYS_MARCH], (1, 1, 0)
    ),
    "wrong level stays": Example(
        [MARCH], [SAYS_MARCH], [SAYS_MARCH], (0, 0, 0), levels=(("201010", "GR"),)
    ),
    "no level yet": Example(
        [MARCH], [SAYS_APRIL], [], (1, 0, 0), levels=(("201520", "UG"),)
    ),
    "no current identity": Example(
        [MARCH], [SAYS_APRIL], [SAYS_APRIL], (0, 0, 0), change_marks=("N",)
    ),
    "before the cutoff": Example(
        [MARCH], [SAYS_APRIL], [SAYS_APRIL], (0, 0, 0), term="201230"
    ),
    "at the cutoff": Example(
        [MARCH], [SAYS_APRIL], [SAYS_MARCH], (1, 1, 0), term="201240"
    ),
    "tied levels": Example(
        [MARCH],
        [],
        [SAYS_MARCH] * 2,
        (0, 2, 0),
        levels=(("201410", "UG"), ("201410", "GR")),
    ),
    "errors count per attempt": Example(
        [APRIL, MARCH],
        [],
        [],
        (0, 0, 2 * 3 * 2),
        levels=(("201010", "UG"), *[("201510", None)] * 3),
        change_marks=(None, None, "I"),
    ),
    "two identities, one change": Example(
        [MARCH], [SAYS_APRIL], [SAYS_MARCH], (1, 1, 0), change_marks=(None, None)
    ),
}


@pytest.fixture(scope="module")
def worked(spark):
    """Run a single sync over all examples, with a separate person ID for each."""
    cases = list(enumerate(EXAMPLES.values()))
    tables = make_sample_tables(
        spark,
        withdrawals=[
            (p, e.term, n, d, None) for p, e in cases for n, d in enumerate(e.dates)
        ],
        transcript_comments=[
            comment(text, p, e.term) for p, e in cases for text in e.before
        ],
        identities=[
            (p, "S", "doe", "jane", mark) for p, e in cases for mark in e.change_marks
        ],
        study_levels=[(p, *level) for p, e in cases for level in e.levels],
    )
    plan = plan_sync(SyncInputs.read(tables), RUN)
    return plan.table.collect(), plan.ledger.rows.collect()


@pytest.mark.parametrize("name", EXAMPLES)
def test_sync_produces_expected_comments_and_counts(worked, name):
    person_id = list(EXAMPLES).index(name)
    example = EXAMPLES[name]
    table, ledger = (
        [row for row in rows if row.person_id == person_id] for rows in worked
    )
    assert Counter(row.comment_text for row in table) == Counter(example.after)
    action_counts = Counter(row.action for row in ledger if row.error is None)
    error_count = sum(row.attempts for row in ledger if row.error)
    assert (
        action_counts["Delete"],
        action_counts["Insert"],
        error_count,
    ) == example.counts


def run_reference_sync(rows):
    """Sync each person-term in plain Python and return the output row counts and control totals."""
    versions, comments, identities, levels = (
        [tuple(None if value == "" else value for value in row) for row in rows[name]]
        for name in ("withdrawals", "transcript_comments", "identities", "study_levels")
    )

    def extract_payload(row):
        return (row[3] or "").replace(WITHDRAWAL_PREFIX, "").strip(" ") or None

    table, totals = [], Counter()
    for person_id, term in {v[:2] for v in versions} | {(c[0], c[2]) for c in comments}:
        history = sorted(v[2:4] for v in versions if v[:2] == (person_id, term))
        expected_payloads = [
            day and day.strftime("%d-%b-%Y") for _, day in history[-1:]
        ]
        group = [c for c in comments if (c[0], c[2]) == (person_id, term)]
        identity_count = sum(i[0] == person_id and i[4] is None for i in identities)
        if identity_count and term >= "201240":
            if any(extract_payload(c) not in expected_payloads for c in group):
                totals["deleted"] += len({c[:4] for c in group if c[3] is not None})
                group = [c for c in group if c[3] is None]
            if expected_payloads and expected_payloads[0] not in map(
                extract_payload, group
            ):
                eligible = [
                    row
                    for row in levels
                    if row[0] == person_id and row[1] and row[1] <= term
                ]
                effective_levels = [
                    row[2] for row in eligible if row[1] == max(r[1] for r in eligible)
                ]
                totals["errors"] += (
                    effective_levels.count(None) * len(history) * identity_count
                )
                for level in set(effective_levels) - {None}:
                    totals["inserted"] += 1
                    text = WITHDRAWAL_PREFIX + (expected_payloads[0] or "")
                    group.append((person_id, level, term, text, "CLERK", RUN.started))
        table += group
    return Counter(table), totals


@pytest.mark.parametrize("seed", [2, 3, 4])
def test_sync_matches_reference_implementation(spark, seed):
    rows = generate_edge_case_rows(seed)
    expected_rows, totals = run_reference_sync(rows)
    plan = plan_sync(SyncInputs.read(make_sample_tables(spark, **rows)), RUN).stored()
    assert collect_row_counts(plan.table) == expected_rows
    processed = totals["inserted"] + totals["deleted"]
    assert plan.ledger.control_totals().first().asDict() == {
        **totals,
        "processed": processed,
    }


def run_sync_twice(spark, spec):
    """Sync the edge-case tables, rerun on the output, and return both change logs."""
    tables = make_sample_tables(spark, **generate_edge_case_rows())
    first_plan = plan_sync(SyncInputs.read(tables), RUN, spec).stored()
    rerun_inputs = SyncInputs.read(
        tables.replacing(COMMENTS.name, materialize(first_plan.table))
    )
    return (
        first_plan.ledger.change_log(),
        plan_sync(rerun_inputs, RUN, spec).ledger.change_log(),
    )


def test_second_run_reinserts_deleted_rows(spark):
    _, second_log = run_sync_twice(spark, DEFAULT_SYNC_SPEC)
    assert set(collect_row_counts(second_log, *PERSON_PAIR_KEY).values()) == {2}


def test_conservative_sync_avoids_rewrites_and_is_idempotent(spark):
    first_log, second_log = run_sync_twice(spark, CONSERVATIVE_SYNC_SPEC)
    assert set(collect_row_counts(first_log, *PERSON_PAIR_KEY).values()) == {1}
    assert second_log.isEmpty()


def test_reconcile_supports_arbitrary_schemas(spark):
    spec = SyncSpec(
        ("sku",), version="rev", value="name", text="label", match=("sku", "label")
    )
    source = make_df(
        spark,
        "sku int, rev int, name string",
        [
            (1, 1, "old"),
            (1, 2, "new"),
            (2, 1, "same"),
            (3, 1, None),
            (None, 1, "no key"),
        ],
    )
    target = make_df(
        spark, "sku int, label string", [(1, "old"), (2, " same "), (4, "gone")]
    )
    plan = reconcile(source, target, spec, checks=[Check("unlabelled", "label")])
    assert collect_row_counts(plan.table) == {(1, "new"): 1, (2, " same "): 1}
    assert collect_row_counts(plan.ledger.rejects, "sku", "error") == {
        (3, " Insert Error: unlabelled"): 1
    }


def test_whole_group_spec_rejects_tied_versions():
    with pytest.raises(ValueError, match="one payload"):
        replace(DEFAULT_SYNC_SPEC, tied_versions=True)


def test_rejects_target_column_that_collides_with_ledger(spark):
    target = make_df(spark, "person_id bigint, action string", [])
    with pytest.raises(ValueError, match="action"):
        reconcile(target, target, DEFAULT_SYNC_SPEC)
