"""Small synthetic versions of every input table, filled with edge cases for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from instep.sources import schemas
from tests.helpers import write_rows

SKEWED_PERSON_ID = 0
INTAKE_PERSON_IDS = range(40, 60)
TERMS = ["201130", "20124", "201240", "201510", "2013A0", "202110", "2021/2=}%"]
LEVELS = ["UG", "GR", "UG ", "zz"]
DATES = [date(2015, 3, 5), date(2015, 4, 9), date(1900, 1, 1), date(2099, 12, 31), None]
TIMES = [
    datetime(2015, 3, 8, 2, 30),
    datetime(2015, 3, 15, 2, 30),
    datetime(2015, 3, 31, 23, 59, 59, 999_999),
    datetime(2020, 6, 1),
    datetime(2023, 1, 1),
    datetime(2023, 11, 5, 1, 30, 0, 500_000),
    datetime(2023, 12, 1),
]
# Deliberately malformed comments, mixed with a few valid ones.
TEXTS = [
    *["Withdrawal Date 05-Mar-2015", "Withdrawal Date 09-Apr-2015"] * 6,
    "Withdrawal Date 01-Jan-1900",
    "Withdrawal Date 05-MAR-2015",
    "Withdrawal Date Withdrawal Date 05-Mar-2015",
    "Withdrawal Date 05-Mar-2015 ",
    "Withdrawal Date 05-Mar-2015\n",
    "Withdrawal Date 05-Mar-2015\t",
    "Withdrawal Date\N{NO-BREAK SPACE}05-Mar-2015",
    "Withdrawal Date 31-Apr-2015",
    "Withdrawal Date 5-mar-0015",
    "Withdrawal Date 05-Mar-0000",
    "Withdrawal Date ",
    "Withdrawal Date",
    " 05-Mar-2015 ",
    "99-Xyz-2015",
    "Merit list",
    "two  \n\nlines\r and 𠮷 " + "and more " * 400,
    "   ",
    "",
    None,
    None,
]
PLAIN_NAMES = ["Doe", "Van Der Berg", "O'Neil-Ross", "McAdam", "doe", "jo "]
NAMES = [
    *PLAIN_NAMES,
    "  O'NEIL-ROSS",
    "3RD",
    "ñandú",
    "ЖУК",
    "汐𠮷x",
    "a" * 40,
    " ",
    "",
    None,
]
USERS = ["kim", "Zoë.Ø", "x" * 40, "", None]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows for each table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def sample_person_id() -> int:
        return SKEWED_PERSON_ID if rng.random() < 1 / 3 else rng.randrange(1, 40)

    def sample_term(person_id: int) -> str:
        return (
            "201510"
            if person_id == SKEWED_PERSON_ID and rng.random() < 0.8
            else choice(TERMS)
        )

    def maybe_null(value, null_rate: float = 0.08):
        return None if rng.random() < null_rate else value

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def sample_person_ids(count: int) -> list[int]:
        return [sample_person_id() for _ in range(count)]

    student_ids = [
        *(f"S{n}" for n in range(60)),
        "S000000000",
        "S000000000",
        "LONGER-THAN-12",
        "",
        None,
    ]
    return {
        "withdrawals": [
            (
                p,
                sample_term(p),
                choice([n, -n - 1, n + 2**60]),
                choice(DATES),
                maybe_null(choice(TIMES)),
            )
            for n, p in enumerate(sample_person_ids(330))
        ],
        "transcript_comments": add_duplicates(
            [
                (
                    p,
                    choice(LEVELS),
                    sample_term(p),
                    choice(TEXTS),
                    choice(USERS),
                    choice(TIMES),
                )
                for p in sample_person_ids(400)
            ]
        ),
        "identities": add_duplicates(
            [(SKEWED_PERSON_ID, "S0", "unmatched", "record", None)] * 12
            + [
                (
                    maybe_null(p),
                    choice(student_ids),
                    choice(NAMES),
                    choice(NAMES),
                    choice([None, None, "", "N", " "]),
                )
                for p in rng.choices(range(1, 38), k=90)
            ]
        ),
        "study_levels": add_duplicates(
            [
                (maybe_null(p), choice([*TERMS, "", None]), choice([*LEVELS, "", None]))
                for p in sample_person_ids(220)
            ]
        ),
        "run_params": add_duplicates(
            [
                (
                    choice(["SYNC", "SYNC", "sync", None]),
                    maybe_null(rng.randrange(40)),
                    choice(["01", "01", "02", None]),
                    choice(["A", "U", " U ", "u", "U\t", "AUDIT", "", None]),
                )
                for _ in range(120)
            ]
        )
        + [("SYNC", 50, "01", "A"), ("SYNC", 51, "01", "U"), ("SYNC", 52, "01", "u")],
        "param_defs": [
            ("SYNC", "01", "Run mode"),
            ("SYNC", "02", None),
            (None, "01", "Other"),
        ],
        "term_codes": [
            ("201130", date(2011, 7, 1), date(2011, 9, 30)),
            ("201240", date(2012, 10, 1), None),
            ("201510", date(2015, 1, 1), date(2015, 3, 31)),
            ("202110", None, date(2021, 3, 31)),
        ],
        "level_codes": [("UG",), ("GR",)],
        "comment_requests": add_duplicates(
            [
                (
                    n,
                    choice(["Insert"] * 5 + ["Delete"] * 5 + ["insert", "", None]),
                    maybe_null(p),
                    maybe_null(choice(["UG"] * 6 + LEVELS + [""])),
                    maybe_null(sample_term(p)),
                    choice(TEXTS),
                    choice(USERS),
                    choice(TIMES),
                )
                for n, p in enumerate(sample_person_ids(500))
            ]
        ),
        "comment_reviews": [
            (n, choice(TEXTS), maybe_null(n % 3 > 0)) for n in range(60)
        ],
        "orders": [
            (n, choice(["O", "F", " O ", "o", " ", "", None])) for n in range(3, 45)
        ],
        "lineitem": add_duplicates(
            [
                (
                    p,
                    maybe_null(rng.randrange(3)),
                    choice(["O", "F", "F ", " ", "", None]),
                )
                for p in sample_person_ids(130)
            ]
        ),
        "events": add_duplicates(
            [
                (
                    n // 2,
                    maybe_null(
                        choice(TIMES) + timedelta(microseconds=rng.randrange(3))
                    ),
                    maybe_null(p),
                    choice(["view", "view", "purchase", "View", None]),
                )
                for n, p in enumerate(sample_person_ids(500))
            ]
        ),
        "intake_identities": add_duplicates(
            [
                (
                    maybe_null(p),
                    choice(student_ids[-9:]),
                    choice(NAMES),
                    choice(NAMES),
                    None,
                )
                for p in INTAKE_PERSON_IDS
            ]
        ),
        "intake_levels": [
            (maybe_null(p), choice([*TERMS, ""]), choice([*LEVELS, None]))
            for p in INTAKE_PERSON_IDS
        ],
        "intake_comments": add_duplicates(
            [
                (
                    p,
                    choice(LEVELS),
                    choice(TERMS),
                    choice(TEXTS),
                    choice(USERS),
                    choice(TIMES),
                )
                for p in rng.choices(INTAKE_PERSON_IDS, k=60)
            ]
        ),
        "duplicate_reviews": [
            (*rng.sample([p, p - 30], 2), choice([True, True, False, None]))
            for p in rng.choices(INTAKE_PERSON_IDS, k=30)
        ],
    }


ALL_SCHEMAS = (
    schemas.TIMED_WITHDRAWALS,
    *schemas.SYNC_INPUTS[1:],
    schemas.TERM_CODES,
    schemas.LEVEL_CODES,
    schemas.REQUESTS,
    schemas.COMMENT_LABELS,
    schemas.ORDERS,
    schemas.ORDER_LINES,
    schemas.EVENTS,
    *schemas.INTAKE_SCHEMAS.values(),
    schemas.DUPLICATE_REVIEWS,
)


def write_edge_case_tables(
    output_dir: Path, rows: dict[str, list[tuple]] | None = None
) -> None:
    """Write every table as Parquet; tables missing from ``rows`` are written empty."""
    rows = generate_edge_case_rows() if rows is None else rows
    for schema in ALL_SCHEMAS:
        write_rows(
            output_dir / f"{schema.name}.parquet", schema, rows.get(schema.name, [])
        )
