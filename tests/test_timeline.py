import random

import pytest

from backhaul.functions.dates import MICROS_PER_DAY
from backhaul.operators.timeline import Past, with_lookback_totals
from backhaul.runtime import create_local_df
from tests.support import collect_by_key

AGES = (
    0,
    1,
    MICROS_PER_DAY,
    MICROS_PER_DAY + 1,
    3 * MICROS_PER_DAY,
    3 * MICROS_PER_DAY + 1,
)

TIME_GENERATORS = {
    "any time of day": lambda rng: rng.randrange(
        -2 * MICROS_PER_DAY, 6 * MICROS_PER_DAY
    ),
    "midnights only": lambda rng: rng.randrange(8) * MICROS_PER_DAY,
    "around midnight": lambda rng: rng.randrange(8) * MICROS_PER_DAY
    + rng.choice([-2, -1, 0, 1]),
    "mostly one instant": lambda rng: rng.choice([2, 2, 2, 2, 1, 3, 5]) * MICROS_PER_DAY
    + rng.choice([7, 7, 7, 6, 8]),
    "mostly undated": lambda rng: rng.choice(
        [None, None, rng.randrange(5 * MICROS_PER_DAY)]
    ),
}


@pytest.mark.parametrize("times", TIME_GENERATORS)
def test_hot_and_regular_keys_match_brute_force_reference(spark, crowded, times):
    rng = random.Random(times)
    keys = ["hot", "hot", "hot", "warm", None, "x", "y", "z"]
    rows = [
        (
            f"{i:03d}",
            rng.choice(keys if i < 80 else keys[:5]),
            TIME_GENERATORS[times](rng),
            rng.choice([None, *range(9)]),
        )
        for i in range(240)
    ]
    totals = [
        Past(f"{agg_func.__name__}_{age}", "x", age, agg_func.__name__)
        for age in AGES
        for agg_func in (sum, max)
    ]
    input_df = create_local_df(
        spark, rows, "order_id string, k string, _time bigint, x int"
    )
    actual = collect_by_key(
        with_lookback_totals(input_df, "k", totals, previous={"before": "order_id"})
    )

    assert len(actual) == len(rows)
    for order_id, key, timestamp, _ in rows:
        same_key_rows = [
            (t, other_id, x)
            for other_id, k, t, x in rows
            if k == key and None not in (t, timestamp)
        ]
        preceding_rows = sorted(
            row for row in same_key_rows if row[:2] < (timestamp, order_id)
        )
        assert actual[order_id]["before"] == (
            preceding_rows[-1][1] if preceding_rows else None
        )
        for age in AGES:
            values = [
                x
                for t, _, x in preceding_rows
                if t <= timestamp - age and x is not None
            ]
            assert actual[order_id][f"sum_{age}"] == (sum(values) if values else None)
            assert actual[order_id][f"max_{age}"] == max(values, default=None)


def test_hot_key_is_distributed_evenly_across_partitions(spark, crowded):
    skewed_df = spark.range(20_000).selectExpr(
        "string(id) AS order_id", "'one' AS k", f"id % 3 * {MICROS_PER_DAY} AS _time"
    )
    result_df = with_lookback_totals(
        skewed_df, "k", [Past("older", "1", MICROS_PER_DAY)]
    ).selectExpr("older", "spark_partition_id() AS task")
    partition_ids = [row.task for row in result_df.collect()]

    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 5


@pytest.mark.parametrize(
    "totals",
    [
        [Past("a", "1", MICROS_PER_DAY // 2)],
        [Past("a", "1", 1), Past("b", "1", within=("x",))],
    ],
)
def test_rejects_lookbacks_incompatible_with_time_slicing(spark, totals):
    with pytest.raises(ValueError):
        with_lookback_totals(spark.range(1), "id", totals)
