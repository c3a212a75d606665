"""Tests for column expressions: cleaning, parsing, hashing, money, dates and statistics."""

import hashlib
import math
import statistics
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import count, count_distinct, unix_seconds

from tests.builders import make_df, collect_sorted_rows
from tillstar.functions import dates, money
from tillstar.functions.hashing import business_key, fingerprint, length_prefixed_key
from tillstar.functions.parsing import parse_date, parse_double, parse_int
from tillstar.functions.text import clean, fold, full_name

# Input strings mapped to their expected values. The malformed inputs are synthetic.
CLEANING_CASES = {
    "  x ": "x",
    "\tx ": "\tx",
    "a  b": "a  b",
    "\xa0": "\xa0",
    "": None,
    "  ": None,
}
INT_CASES = {
    **{
        "12": 12,
        "+5": 5,
        "0012": 12,
        "-12.7": -12,
        "5.": 5,
        ".5": 0,
        "-.5": 0,
        "\t7\n": 7,
    },
    **{"2147483647.9": 2**31 - 1, "-2147483648": -(2**31), "0" * 50 + "1": 1},
    **dict.fromkeys(
        ["2147483648", "1e3", "1,000", "abc", ".", "-", "", "1 2", "٣", "\xa07"]
    ),
}
DOUBLE_CASES = {
    **{
        "12.50": 12.5,
        "5.": 5.0,
        ".5": 0.5,
        "-1e3": -1000.0,
        " 2\t": 2.0,
        "-Infinity": -math.inf,
    },
    **dict.fromkeys(["$3.50", "3,50", "1.5f", "0x10", "e3", "1e", ".", ""]),
}
DATE_CASES = {
    **dict.fromkeys(["1/2/2021", "01/02/2021", " 1/2/2021 "], date(2021, 1, 2)),
    "2/29/2020": date(2020, 2, 29),
    **dict.fromkeys(["2/29/2021", "13/1/2021", "0/1/2021"]),
    **dict.fromkeys(["2021-01-02", "1/2/21", "1/2/2021 9:00"]),
}
NORMALIZATION_CASES = {
    "Zoë": "zoe",
    "Zoe\N{COMBINING DIAERESIS}": "zoe",
    " O'Neil-2 ": "oneil2",
    "--": None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("convert", "expected"),
    [
        (clean, CLEANING_CASES),
        (parse_int, INT_CASES),
        (parse_double, DOUBLE_CASES),
        (parse_date, DATE_CASES),
        (fold, NORMALIZATION_CASES),
    ],
)
def test_string_conversion_is_independent_of_ansi_mode(spark, ansi, convert, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = make_df(session, "text string", zip([*expected, None]))
    assert dict(df.select("text", convert("text")).collect()) == {
        **expected,
        None: None,
    }


def test_full_name_is_never_null(spark):
    rows = [
        ("Ann", "Lee"),
        (None, "Lee"),
        ("Ann", None),
        (None, None),
        (" Ann ", "Lee "),
    ]
    names_df = make_df(spark, "first string, last string", rows).select(
        full_name("first", "last")
    )
    assert [name for (name,) in names_df.collect()] == [
        "Ann Lee",
        "Lee",
        "Ann",
        "",
        "Ann  Lee",
    ]


def test_business_key_serializes_typed_values(spark):
    row = ("Zoë", None, 3.0, 12_500_000.0, 0.0005, date(2021, 1, 2))
    df = make_df(spark, "a string, b int, c double, d double, e double, f date", [row])
    serialized = "Zoë||__NULL__||3.0||1.25E7||5.0E-4||2021-01-02"
    key = df.select(business_key(df.columns)).first()[0]
    assert key == hashlib.sha256(serialized.encode()).hexdigest()


def test_length_prefixed_key_encodes_lengths_and_nulls(spark):
    df = make_df(spark, "a string, b int, c string, d double", [("Zoë", None, "", 3.0)])
    key = df.select(length_prefixed_key(df.columns)).first()[0]
    assert key == hashlib.sha256("3:Zoë-0:3:3.0".encode()).hexdigest()


def test_fingerprint_distinguishes_rows_with_colliding_business_keys(spark):
    rows = [("a||b", "c"), ("a", "b||c"), ("__NULL__", "x"), (None, "x"), ("x", None)]
    counts_df = make_df(spark, "a string, b string", rows).agg(
        count_distinct(business_key("ab")), count_distinct(fingerprint("ab"))
    )
    assert tuple(counts_df.first()) == (3, 5)


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = Random(1)
    groups = [
        [1.005],
        [-2.675],
        [0.1, 0.2, 0.005],
        [0.004999, 0.005],
        [9.99e11] * 20,
        [4.9999e-7],
    ]
    for digits in (2, 3, 9):
        groups += [
            [round(rng.uniform(-99, 99), digits) for _ in range(7)] for _ in range(50)
        ]
    rows = [
        (group_id, amount)
        for group_id, group in enumerate(groups)
        for amount in (*group, None)
    ]
    totals_df = (
        make_df(spark, "id int, paid double", rows)
        .groupBy("id")
        .agg(money.exact_sum("paid").alias("total"), count("paid").alias("n"))
        .select(
            "id",
            money.from_cents(money.to_cents("total")),
            money.mean_amount("total", "n"),
        )
    )

    def round_half_up(value, scale):
        return Decimal(str(value)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)

    exact_sums = [sum(round_half_up(amount, 6) for amount in group) for group in groups]
    assert collect_sorted_rows(totals_df) == [
        (
            group_id,
            float(round_half_up(total, 2)),
            float(round_half_up(total / len(group), 2)),
        )
        for group_id, (total, group) in enumerate(zip(exact_sums, groups))
    ]


def test_exact_sum_ignores_non_finite_and_out_of_range_amounts(spark):
    amounts_df = make_df(spark, "paid double", zip([math.nan, math.inf, 1e300, None]))
    assert amounts_df.agg(money.exact_sum("paid")).first()[0] is None


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    event_time = datetime(2023, 12, 31, 23, 50, tzinfo=UTC)
    result_df = make_df(session, "at timestamp", [(event_time,)]).select(
        dates.date_key(dates.utc_day("at")), unix_seconds(dates.utc_hour("at"))
    )
    assert collect_sorted_rows(result_df) == [
        (20231231, event_time.replace(minute=0).timestamp())
    ]
