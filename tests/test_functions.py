from datetime import date, datetime

import pytest

from backhaul.functions import dates, text
from backhaul.functions.numbers import Bins, clip
from backhaul.functions.sql import literal
from backhaul.runtime import create_local_df


def evaluate(spark, expression: str, values, data_type: str = "string") -> list:
    """Evaluate a SQL expression for each value, supplied as column ``x``."""
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"x {data_type}")
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\",
        "\\'",
        "${env:HOME}",
        "two\nlines",
        "-- no",
        "😀",
        -1e-7,
        1e300,
        -3,
        True,
        None,
    ],
)
def test_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value), ["any"]) == [value]


def test_parse_number_accepts_only_plain_decimals(spark):
    cases = {
        "-2.50": -2.5,
        "007": 7,
        "1,250.00": None,
        "12 pcs": None,
        "1e3": None,
        ".5": None,
        "5.": None,
        "+1": None,
        "NaN": None,
        "١": None,
    }
    assert evaluate(spark, text.parse_number("x"), cases) == list(cases.values())


def test_parse_time_accepts_only_valid_iso_dates_and_timestamps(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-01-01 23:59:59": datetime(2023, 1, 1, 23, 59, 59),
    }
    cases |= dict.fromkeys(
        [
            "2023-02-29",
            "2023-1-1",
            "2023-01-01 24:00:00",
            "2023-01-01 10:00",
            "0000-01-01",
            "now",
            None,
        ]
    )
    assert evaluate(spark, text.parse_time("x"), cases) == list(cases.values())


def test_bins_include_upper_bound(spark):
    ages = [0, 20, 25, 25.5, 121, None]
    upper_bounds = {"young": 25, "middle": 35, "old": 120}
    assert evaluate(spark, Bins(upper_bounds).label("x"), ages, "double") == [
        "young",
        "young",
        "young",
        "middle",
        None,
        None,
    ]
    assert evaluate(
        spark, Bins(upper_bounds, includes_start=False).label("x"), [0], "double"
    ) == [None]


def test_clip_preserves_nulls(spark):
    assert evaluate(spark, clip("x", -1, 5), [-9, 3, 9, None], "int") == [
        -1,
        3,
        5,
        None,
    ]


def test_elapsed_days_are_floored_and_weeks_end_on_sunday(spark):
    timestamps = [
        datetime(2025, 1, 4, 22),
        datetime(2025, 1, 5, 23, 59),
        datetime(2025, 1, 6),
    ]
    assert evaluate(
        spark, dates.elapsed_days("DATE '2025-01-05'", "x"), timestamps, "timestamp_ntz"
    ) == [-1, 0, 1]
    assert evaluate(spark, dates.week_end("x"), timestamps, "timestamp_ntz") == [
        date(2025, 1, 5),
        date(2025, 1, 5),
        date(2025, 1, 12),
    ]
    assert (
        evaluate(
            spark, dates.from_micros(dates.to_micros("x")), timestamps, "timestamp_ntz"
        )
        == timestamps
    )


def test_serial_id_zero_pads_without_truncating(spark):
    assert evaluate(spark, text.serial_id("N", "x", 3), [7, 12345], "int") == [
        "N007",
        "N12345",
    ]
