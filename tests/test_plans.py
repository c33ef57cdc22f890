"""Check the physical plan properties that the library relies on to scale."""

import pytest

from backhaul.features import history
from backhaul.plans.evaluation.thresholds import threshold_sweep
from backhaul.plans.history.audits import customer_return_summary
from backhaul.plans.history.lookups import (
    customer_lifetime_history,
    history_as_of_lookup,
)
from backhaul.plans.segments.crosses import (
    cross_segment_rates,
    province_logistics_summary,
)
from backhaul.plans.warehouse.pricing import active_promotion_pricing
from backhaul.sources.tables import read_history, read_table


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_customer_windows_share_one_shuffle_and_one_sort(spark, odd_shop, plan):
    plan_text = plan(history.with_row_exclusive_history(read_history(spark, odd_shop)))
    assert (plan_text.count("Exchange"), plan_text.count("Sort [")) == (1, 1)


def test_history_scan_prunes_unused_columns(spark, odd_shop, plan):
    (scan,) = [
        line
        for line in plan(customer_lifetime_history(spark, odd_shop)).splitlines()
        if "FileScan" in line
    ]
    assert scan.split("]")[0].count("#") == 5


def test_small_batch_filters_history_with_broadcast_semi_join(spark, odd_shop, plan):
    lines = plan(history_as_of_lookup(spark, odd_shop)).splitlines()
    assert any("BroadcastHashJoin" in line and "LeftSemi" in line for line in lines)


def test_low_cardinality_groupings_share_one_shuffle_and_offsets_exclude_customer_and_product_keys(
    spark, odd_shop, crowded, plan
):
    orders_df = read_history(spark, odd_shop)
    plan_text = plan(
        history.with_multi_key_history(orders_df, tuple(history.PRIOR_GROUPINGS)[2:])
    )
    # The other two shuffles move only the starting offsets of the running totals.
    assert plan_text.count("Exchange") == 3
    assert "Join" not in plan_text
    lines = plan(history.with_multi_key_history(orders_df)).splitlines()
    (expand_node,) = [
        line for line in lines if "Expand" in line and "payment_method" in line
    ]
    assert "customer_id" not in expand_node and "product_id" not in expand_node


def test_first_orders_limit_is_applied_before_shuffle(spark, odd_shop, plan):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan(customer_return_summary(spark, odd_shop)).splitlines()
    )


@pytest.mark.parametrize("report", [cross_segment_rates, province_logistics_summary])
def test_top_segments_and_couriers_use_partial_aggregation(
    spark, odd_shop, plan, report
):
    plan_text = plan(report(spark, odd_shop))
    assert (
        "partial_min_by" in plan_text
        and "Window" not in plan_text
        and "mode(" not in plan_text
    )


@pytest.mark.parametrize(
    "lookup",
    [
        history_as_of_lookup,
        active_promotion_pricing,
        threshold_sweep,
        customer_lifetime_history,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, odd_shop, crowded, plan, lookup
):
    plan_text = plan(lookup(spark, odd_shop))
    assert not any(
        operator in plan_text
        for operator in ("NestedLoop", "Cartesian", "SinglePartition", "Python")
    )
