"""Point-in-time semantics of the history features, on timelines small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from backhaul.features import history
from backhaul.operators.skew import MIN_SLICE_ROWS
from backhaul.plans.history.lookups import customer_history_at
from tests.support import collect_by_key, settings, make_table_df


def order(order_id, month_day, is_returned, amount=10, **extra_fields):
    order_date = month_day and datetime.fromisoformat(f"2025-{month_day}")
    return dict(
        order_id=order_id,
        customer_id="a",
        order_date=order_date,
        is_returned=is_returned,
        total_amount=Decimal(amount),
        **extra_fields,
    )


# Two orders share a timestamp, the fourth is exactly 30 days after the first, and the last has a null date.
TIMELINE = [
    order("1", "01-01", 1, 10),
    order("2", "01-11", 0, 20),
    order("3", "01-11", 1, 30),
    order("4", "01-31", 1, 40),
    order("5", "03-15", 0, 50),
    order("6", None, 1, 60),
]


@pytest.fixture(params=["ordinary", "hot"], autouse=True)
def route(request, spark):
    with settings(spark, {MIN_SLICE_ROWS: 2} if request.param == "hot" else {}):
        yield


def columns(df, *names):
    rows = [
        row for _, row in sorted(collect_by_key(df.select("order_id", *names)).items())
    ]
    return [[row[name] for row in rows] for name in names]


def test_strict_windows_exclude_same_timestamp_and_include_lower_bound(spark):
    result_df = history.with_strict_window_history(
        make_table_df(spark, "order_history", TIMELINE), [30]
    )
    assert columns(result_df, "hist_order_count_30d", "hist_spend_sum_30d") == [
        [0, 1, 1, 3, 0, 0],
        [0, 10, 10, 60, 0, 0],
    ]


def test_row_exclusive_history_counts_preceding_rows_with_same_timestamp(spark):
    result_df = history.with_row_exclusive_history(
        make_table_df(spark, "order_history", TIMELINE), [30]
    )
    counts, days = columns(result_df, "hist_order_count_30d", "days_since_last_order")
    assert counts == [0, 1, 2, 3, 0, 0]
    assert days == [999, 10, 0, 20, 43, 999]


def test_shifted_history_uses_previous_order_window_excluding_lower_bound(spark):
    result_df = history.with_shifted_history(
        make_table_df(spark, "order_history", TIMELINE), [30]
    )
    counts, rates = columns(result_df, "hist_order_count_30d", "hist_return_rate_30d")
    assert counts == [0, 1, 2, 3, 3, 0]
    assert rates == pytest.approx([0, 1, 1 / 2, 2 / 3, 2 / 3, 0])


def test_lagged_labels_include_one_order_before_window(spark):
    result_df = history.with_lagged_label_history(
        make_table_df(spark, "order_history", TIMELINE), [30]
    )
    assert columns(result_df, "lagged_return_rate_30d") == [
        [None, 1, 1 / 2, 2 / 3, 1, None]
    ]


def test_return_counts_only_after_return_date(spark):
    orders = [
        order("1", "01-01", 1, return_date=datetime(2025, 2, 10)),
        order("2", "02-01", 0),
        order("3", "02-10", 0),
        order("4", "02-20", 0),
        order("5", "03-13", 0),
    ]
    result_df = history.with_known_return_history(
        make_table_df(spark, "order_history", orders), [30]
    )
    assert columns(result_df, "hist_return_count_30d", "days_since_last_return") == [
        [0, 0, 0, 1, 0],
        [-1, -1, -1, 10, 31],
    ]


def test_backdated_return_counts_only_after_order_date(spark):
    orders = [
        order("1", "02-01", 0),
        order("2", "03-01", 1, return_date=datetime(2025, 1, 20)),
        order("3", "03-02", 0),
    ]
    result_df = history.with_known_return_history(
        make_table_df(spark, "order_history", orders), [30, 60]
    )
    assert columns(result_df, "hist_return_count_30d", "hist_return_count_60d") == [
        [0, 0, 0],
        [0, 0, 1],
    ]


def test_customer_history_as_of_timestamp(spark):
    result = customer_history_at(
        make_table_df(spark, "order_history", TIMELINE), "a", datetime(2025, 4, 11)
    ).first()
    assert (
        result.hist_order_count,
        result.hist_return_count,
        result.hist_order_count_90d,
    ) == (5, 3, 4)
