from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from instep.functions.dates import (
    date_text,
    local_timestamp_literal,
    parse_date,
    seconds_between,
    format_timestamp,
)
from instep.functions.text import audit_user, display_name
from instep.plans.comments import payload_of
from tests.helpers import make_df


def evaluate(spark, column_fn, data_type, *values):
    columns = [f"c{i}" for i in range(len(values))]
    df = make_df(
        spark, ",".join(f"{column} {data_type}" for column in columns), [values]
    )
    return df.select(column_fn(*map(col, columns))).first()[0]


@pytest.mark.parametrize(
    ("last", "first", "expected"),
    [
        ("  O'NEIL-ROSS", "mary ann", "O'Neil-Ross, Mary Ann"),
        ("O'Neil-Ross", "Mary Ann", "O'Neil-Ross, Mary Ann"),
        ("McAdam", "Jo", "Mcadam, Jo"),
        ("doe", None, "Doe,  "),
        ("doe", "", "Doe,  "),
        (None, "jane", ", Jane"),
        ("featherstonehaugh-cholmondeley", "jo", "Featherstonehaugh-Cholmondeley"),
        ("SMITH 3RD", "ØYVIND", "Smith 3rd, Øyvind"),
        ("жук", "𠮷AB", "Жук, 𠮷ab"),
        ("𠮷" * 29, "x", "𠮷" * 29 + ","),
    ],
)
def test_display_name(spark, last, first, expected):
    assert evaluate(spark, display_name, "string", last, first) == expected


# These inputs are deliberately malformed.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Withdrawal Date 05-Mar-2015", "05-Mar-2015"),
        (" Withdrawal Date Withdrawal Date 05-Mar-2015  ", "05-Mar-2015"),
        ("Withdrawal Withdrawal Date Date x", "Withdrawal Date x"),
        ("Withdrawal Date 05-Mar-2015\t", "05-Mar-2015\t"),
        ("withdrawal date x", "withdrawal date x"),
        ("Withdrawal Date", "Withdrawal Date"),
        ("Withdrawal Date ", None),
        ("  ", None),
        (None, None),
    ],
)
def test_payload_extraction(spark, text, expected):
    assert evaluate(spark, payload_of, "string", text) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("05-Mar-2015", date(2015, 3, 5)),
        ("5-mAR-0001", date(1, 3, 5)),
        ("29-Feb-2016", date(2016, 2, 29)),
        ("10-Oct-1582", date(1582, 10, 10)),
        ("29-Feb-1900", None),
        ("00-Mar-2015", None),
        ("05-Mar-0000", None),
        ("05-Xyz-2015", None),
        ("05-Mar-15", None),
        ("05-Mar-2015\n", None),
        ("٠٥-Mar-2015", None),
    ],
)
def test_parse_date(spark, text, expected):
    assert evaluate(spark, parse_date, "string", text) == expected


def test_date_text_pads_year_to_four_digits(spark):
    assert evaluate(spark, date_text, "date", date(15, 3, 5)) == "05-Mar-0015"


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2015, 3, 8, 2, 30)
    literal = spark.range(1).select(local_timestamp_literal(dst_gap_time)).first()[0]
    assert format_timestamp(literal) == "08-Mar-2015 02:30:00 AM"
    start = datetime(2015, 3, 8, 1)
    end = datetime(2015, 3, 8, 4, 0, 0, 1)
    assert (
        str(evaluate(spark, seconds_between, "timestamp_ntz", start, end))
        == "10800.000001"
    )


def test_audit_user(spark):
    assert evaluate(spark, audit_user, "string", "zoë" * 11, "other") == "ZOË" * 10
    assert evaluate(spark, audit_user, "string", "", "other") == "OTHER"
    session_user = spark.sparkContext.sparkUser().upper()[:30]
    assert evaluate(spark, audit_user, "string", None) == session_user
