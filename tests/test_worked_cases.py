"""Check each query against hand-computed results on a small synthetic school dataset.

Scenarios by person ID:

1. Revised withdrawal date; comments hold the old date twice, the new date and an unrelated
   remark; duplicate identity rows.
2. Date set in a later version, an uppercase month, a null comment, two names and a null level.
3. No comment, no current identity and no level in effect yet.
4. Correct date at the wrong level, and an undated withdrawal in an unknown term.
5. Comments only.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from instep.cli import discover_queries
from instep.plans.comments import WITHDRAWAL_PREFIX
from tests.helpers import (
    APRIL,
    EARLIER_TIMESTAMP,
    MARCH,
    SAYS_APRIL,
    SAYS_MARCH,
    collect_row_counts,
    comment,
)
from tests.odd_tables import write_edge_case_tables

TERM, UNKNOWN = "201510", "201520"
IN_TERM = datetime(2015, 3, 31, 23, 59)
AFTER_TERM = EARLIER_TIMESTAMP
CAPITALS = WITHDRAWAL_PREFIX + "09-APR-2015"
REMARK = "Merit list"
JANE = (1, "S1", "Doe, Jane")
ED = (4, "S4", "Poe, Ed")
TWO_NAMES = [(2, "S2", "Abel,  "), (2, "S9", "Cain, Al")]

WITHDRAWALS = [
    (1, TERM, 1, APRIL, IN_TERM),
    (1, TERM, 5, MARCH, AFTER_TERM),
    (2, TERM, 1, None, AFTER_TERM),
    (2, TERM, 2, APRIL, IN_TERM),
    (3, TERM, 1, MARCH, None),
    (4, TERM, 1, MARCH, IN_TERM),
    (4, UNKNOWN, 1, None, IN_TERM),
]
INPUT_ROWS = {
    "withdrawals": WITHDRAWALS,
    "transcript_comments": [
        *map(comment, [SAYS_APRIL, SAYS_APRIL, SAYS_MARCH, REMARK]),
        comment(REMARK, 1, "201110"),
        comment(CAPITALS, 2),
        comment("", 2),
        comment(SAYS_MARCH, 4),
        comment(SAYS_MARCH, 5),
        comment(REMARK, 5),
    ],
    "identities": [
        *[(1, "S1", "doe", "jane", None)] * 2,
        (1, "S9", "doe", "jane", "I"),
        (2, "S2", "abel", None, None),
        (2, "S9", "cain", "al", ""),
        (3, "S3", "roe", "max", "N"),
        (4, "S4", "poe", "ed", None),
    ],
    "study_levels": [
        *((1, "201010", level) for level in ("UG", "zz")),
        (2, "201010", None),
        (3, "201610", "UG"),
        *((4, TERM, level) for level in ("LW", "GR")),
    ],
    "term_codes": [(TERM, date(2015, 1, 1), date(2015, 3, 31))],
    "level_codes": [("UG",), ("GR",)],
}

EXPECTED = {
    "drift_by_term": [(TERM, 1, 1, 1, 1, 1, 0.8), (UNKNOWN, 0, 1, 0, 0, 0, 1.0)],
    "stale_causes_by_user": [
        ("STAFF", "superseded", 2, 1),
        ("STAFF", "other_text", 2, 2),
        *(("STAFF", cause, 1, 1) for cause in ("month_case", "blank", "no_withdrawal")),
    ],
    "wrong_level_comments": [(4, TERM, "UG", "GR,LW", 1)],
    "unresolved_after_sync": [
        (2, TERM, "09-Apr-2015", "null_level", 1),
        (3, TERM, "05-Mar-2015", "no_identity", 0),
    ],
    "withdrawal_revisions": [
        (1, TERM, 5, MARCH, 1, APRIL, -35, "moved", False),
        (2, TERM, 2, APRIL, 1, None, None, "set", True),
    ],
    "withdrawals_at_term_end": [
        (1, TERM, 1, APRIL, 5, MARCH, "changed"),
        (2, TERM, 2, APRIL, 2, APRIL, "same"),
        (3, TERM, None, None, 1, MARCH, "unrecorded"),
        (4, TERM, 1, MARCH, 1, MARCH, "same"),
    ],
    "withdrawals_by_term_and_level": [
        *((TERM, level, 1, 0, 1) for level in ("UG", "zz")),
        (TERM, None, 2, 0, 1),
        *((TERM, level, 1, 0, 0) for level in ("GR", "LW")),
        *((UNKNOWN, level, 1, 1, 0) for level in ("GR", "LW")),
    ],
    "identity_conflicts": [
        (1, 2, 1, "repeated"),
        (2, 2, 0, "conflicting"),
        (3, 0, 1, "no_current"),
        (5, 0, 0, "unknown_person"),
    ],
    "external_id_crosswalk": [
        ("S1", 1, True, "S1", 1),
        ("S9", 1, False, "S1", 2),
        ("S2", 2, True, "S2", 1),
        ("S9", 2, True, "S2", 2),
        ("S3", 3, False, None, 1),
        ("S4", 4, True, "S4", 1),
    ],
    "expand_to_group": [
        *((*comment(text), True, 2) for text in (SAYS_APRIL, SAYS_APRIL, REMARK)),
        (*comment(SAYS_MARCH), False, 2),
        *((*comment(text, 2), True, 2) for text in (CAPITALS, None)),
        *((*comment(text, 5), True, 2) for text in (SAYS_MARCH, REMARK)),
    ],
    "rejoin_versions": [
        (2, TERM, 1, None, "09-Apr-2015", False, True),
        (2, TERM, 2, APRIL, "09-Apr-2015", True, False),
        (3, TERM, 1, MARCH, "05-Mar-2015", True, False),
        (4, UNKNOWN, 1, None, None, True, False),
    ],
    "attach_identity": [
        *((*version[:4], "S1", "doe", "jane") for version in WITHDRAWALS[:2] * 2),
        *((*version[:4], "S2", "abel", None) for version in WITHDRAWALS[2:4]),
        *((*version[:4], "S9", "cain", "al") for version in WITHDRAWALS[2:4]),
        *((*version[:4], "S4", "poe", "ed") for version in WITHDRAWALS[5:]),
    ],
    "delete_candidates": [
        (*JANE, "UG", TERM, SAYS_APRIL, 2 * 2 * 2),
        *((*JANE, "UG", TERM, text, 2 * 2) for text in (SAYS_MARCH, REMARK)),
        *(
            (*name, "UG", TERM, text, 2)
            for name in TWO_NAMES
            for text in (CAPITALS, None)
        ),
    ],
    "insert_candidates": [
        *((*JANE, level, TERM, SAYS_MARCH, 2 * 2) for level in ("UG", "zz")),
        *((*name, None, TERM, SAYS_APRIL, 2) for name in TWO_NAMES),
        *((*ED, level, UNKNOWN, WITHDRAWAL_PREFIX, 1) for level in ("GR", "LW")),
    ],
    "archive_unrelated_comments": [comment(REMARK)],
    "sync_with_lookup_checks": [
        (1, "UG", TERM, SAYS_MARCH, "inserted"),
        (1, "zz", TERM, SAYS_MARCH, "unknown_level"),
        (2, None, TERM, SAYS_APRIL, "null_level"),
        *(
            (4, level, UNKNOWN, WITHDRAWAL_PREFIX, "unknown_term")
            for level in ("GR", "LW")
        ),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("school")
    queries = discover_queries()
    write_edge_case_tables(data_dir, INPUT_ROWS)

    def run_query(name):
        return collect_row_counts(queries[name](spark, str(data_dir)))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == Counter(EXPECTED[name])
