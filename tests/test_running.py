import math
import random

import numpy as np
import pytest

from backhaul.operators import quantiles
from backhaul.operators.joins import join_one_to_one, lookup, left_join_one_to_many
from backhaul.operators.quantiles import (
    exact_medians,
    order_statistics,
    quantile_summaries,
)
from backhaul.operators.running import RunningTotal, running_totals
from backhaul.operators.skew import MIN_SLICE_ROWS, compute_range_slices, find_hot_keys
from backhaul.runtime import create_local_df
from tests.support import assert_same_rows, collect_by_key, collect_records, settings


def test_running_totals_match_python_reference_for_multiple_groupings(spark, crowded):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["a", "a", "b", None]),
            rng.choice([1, 2, None]),
            rng.choice([-5, 3, 8, None]),
        )
        for n in range(200)
    ]
    totals = [
        RunningTotal("overall", "x"),
        RunningTotal("by_k", "x", ("k",)),
        RunningTotal("top", "x", ("k", "j"), "max"),
        RunningTotal("by_j", "1", ("j",)),
    ]
    actual = collect_by_key(
        running_totals(
            create_local_df(spark, rows, "n int, k string, j int, x int"), ["n"], totals
        ),
        "n",
    )

    assert len(actual) == len(rows)
    for n, k, j, _ in rows:
        prior_rows = [row for row in rows[:n] if row[3] is not None]
        group_values = [row[3] for row in prior_rows if row[1] == k]
        assert actual[n]["overall"] == (
            sum(row[3] for row in prior_rows) if prior_rows else None
        )
        assert actual[n]["by_k"] == (sum(group_values) if group_values else None)
        assert actual[n]["top"] == max(
            (row[3] for row in prior_rows if row[1:3] == (k, j)), default=None
        )
        assert actual[n]["by_j"] == (sum(row[2] == j for row in rows[:n]) or None)


def test_range_slices_are_ordered_and_balanced_with_skewed_timestamps(spark):
    df = spark.range(40_000).selectExpr(
        "IF(id % 4 = 0, id, 7) AS moment", "string(id) AS order_id"
    )
    with settings(spark, {MIN_SLICE_ROWS: 6000}):
        slice_expr = compute_range_slices(
            df, ["moment", "order_id"], rows=40_000
        ).number
    sorted_rows = sorted(df.selectExpr("*", f"{slice_expr} AS slice").collect())

    slice_ids = [row.slice for row in sorted_rows]
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) == 7
    assert np.bincount(slice_ids).max() < 1.5 * 40_000 / 7


def test_hot_keys_include_null_and_condition_is_null_safe(spark, crowded):
    keys_df = create_local_df(
        spark,
        [(key,) for key in ["it's"] * 30 + [None] * 25 + ["cold"] * 3],
        "k string",
    )
    hot_keys = find_hot_keys(keys_df, "k")

    assert hot_keys.counts == {"it's": 30, None: 25}
    assert (
        keys_df.filter(hot_keys.condition).count(),
        keys_df.filter(f"NOT {hot_keys.condition}").count(),
    ) == (55, 3)


def test_salted_lookup_matches_plain_left_join(spark, crowded):
    fact_df = create_local_df(
        spark,
        [(str(n), ["hot", "hot", None, f"k{n % 7}"][n % 4]) for n in range(200)],
        "order_id string, k string",
    )
    dimension_df = create_local_df(
        spark, [("hot", 1), ("k3", 2), ("unused", 3)], "k string, v int"
    )

    assert collect_by_key(lookup(fact_df, dimension_df, "k")) == collect_by_key(
        fact_df.join(dimension_df, "k", "left")
    )


def test_skewed_one_to_many_join_matches_plain_left_join(spark, crowded):
    parent_df = create_local_df(
        spark, [("hot", 1), ("cold", 2), ("childless", 3)], "k string, v int"
    )
    foreign_keys = ["hot"] * 21 + ["unknown"] * 150 + ["cold"] * 2
    child_df = create_local_df(
        spark, [(k, i) for i, k in enumerate(foreign_keys)], "k string, child int"
    )

    result_df = left_join_one_to_many(parent_df, child_df, "k", salt_from="child")
    assert_same_rows(
        collect_records(result_df),
        collect_records(parent_df.join(child_df, "k", "left")),
    )


def test_one_to_one_join_rejects_mismatched_keys(spark):
    left_df = create_local_df(spark, [("a", 1), ("b", 2)], "order_id string, x int")
    right_df = create_local_df(
        spark, [("b", 9, 20), ("a", 9, 10)], "order_id string, x int, y int"
    )

    assert collect_records(
        join_one_to_one(left_df, right_df, "order_id").orderBy("x")
    ) == [
        {"order_id": "a", "x": 1, "y": 10},
        {"order_id": "b", "x": 2, "y": 20},
    ]
    with pytest.raises(ValueError, match="don't line up"):
        join_one_to_one(left_df, right_df.filter("y = 10"), "order_id")


def test_quantiles_match_numpy(spark):
    rng = random.Random(2)
    probabilities = [0, 0.2, 0.5, 0.7076, 1]
    rows = [
        (rng.gauss(0, 9), rng.choice([0.0, 0.0, 0.0, 2.5, None]), None)
        for _ in range(301)
    ]
    df = create_local_df(spark, rows, "spread double, tied double, empty double")
    actual = quantile_summaries(df, df.columns, probabilities)

    for column_index, name in enumerate(["spread", "tied"]):
        values = [row[column_index] for row in rows if row[column_index] is not None]
        assert actual[name].size == len(values)
        assert actual[name].quantiles == pytest.approx(
            np.quantile(values, probabilities), abs=1e-12
        )
    assert actual["empty"] == (0, [None] * 5)
    assert exact_medians(df, ["empty"]) == {"empty": 0.0}


def test_order_statistics_are_exact_for_extreme_and_closely_spaced_values(spark):
    close_values = [1 + step * 2.0**-52 for step in range(9)] + [
        1 + 10.0**-power for power in range(3, 15)
    ]
    values = sorted(
        [
            -math.inf,
            -1e308,
            -1.5,
            -5e-324,
            0.0,
            0.0,
            5e-324,
            *close_values,
            7.0,
            7.0,
            7.0,
            1.7e308,
            math.inf,
        ]
    )
    df = create_local_df(spark, zip([*reversed(values), None, math.nan]), "x double")

    assert order_statistics(df, ["x"], range) == [
        (len(values), dict(enumerate(values)))
    ]


def test_multi_column_order_statistics_are_exact_without_exploding_every_value(
    spark, monkeypatch
):
    close_values = [1 + step * 2.0**-52 for step in range(9)] + [
        -1 - 10.0**-power for power in range(3, 15)
    ]
    values = [
        -math.inf,
        -1e308,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        *close_values,
        7.0,
        7.0,
        1.7e308,
        math.inf,
    ]
    df = create_local_df(
        spark, zip([*values, None, math.nan] * 100), "x double"
    ).coalesce(2)
    scales = (1, -1, 0.5, -0.5, 0.25, -0.25, 0.125)
    row_counts = []
    original_count_buckets = quantiles._count_buckets

    def count_buckets_spy(runs_df, positions):
        row_counts.append(runs_df.count())
        return original_count_buckets(runs_df, positions)

    monkeypatch.setattr(quantiles, "_count_buckets", count_buckets_spy)
    *actual, null_stats = order_statistics(
        df, [*(f"x * {scale}D" for scale in scales), "NULL"], range
    )

    expected = [sorted(value * scale for value in values * 100) for scale in scales]
    assert actual == [
        (len(column), dict(enumerate(column))) for column in expected
    ] and null_stats == (0, {})
    assert len(row_counts) > 1 and max(row_counts) <= 2 * len(scales) * len(values)
