from fractions import Fraction

import numpy as np
import pytest

from backhaul.catalog import get_reference_sql
from backhaul.plans.signal.scores import relabel_by_risk_signal, rule_risk_signal
from backhaul.sources.store import Store
from tests.odd_shop import make_edge_case_tables
from tests.support import collect_by_key, run_sql, write_table


def recompute_counters(orders: list[dict]) -> list[dict]:
    """Recompute each order's stored history counters in plain Python."""
    dated_orders = [order for order in orders if order["order_date"]]
    updated_orders = []
    for order in orders:
        prior_orders = [
            other
            for other in (dated_orders if order["order_date"] else [])
            if other["customer_id"] == order["customer_id"]
            and (
                other["order_date"],
                other["order_id"],
            )
            < (order["order_date"], order["order_id"])
        ]
        updated_orders.append(
            order
            | {
                "hist_order_count": len(prior_orders),
                "hist_return_rate": float(
                    round(
                        Fraction(
                            sum(other["is_returned"] for other in prior_orders),
                            len(prior_orders) or 1,
                        ),
                        4,
                    )
                ),
                "days_since_last_order": min(
                    (
                        (order["order_date"] - other["order_date"]).days
                        for other in prior_orders
                    ),
                    default=-1,
                ),
                "is_repurchased_item": int(
                    order["product_id"]
                    in {other["product_id"] for other in prior_orders} - {None}
                ),
            }
        )
    return updated_orders


def test_relabelling_matches_six_reference_iterations(spark, odd_shop, tmp_path):
    orders = recompute_counters(make_edge_case_tables()["order_history"])
    for step in range(6):
        write_table(
            spark,
            tmp_path / str(step) / "order_history.parquet",
            "order_history",
            orders,
        )
        signals = {
            row["order_id"]: row["signal"]
            for row in run_sql(
                get_reference_sql(rule_risk_signal), tmp_path / str(step)
            )
        }
        cutoff = np.quantile(list(signals.values()), 0.7076)
        orders = recompute_counters(
            [
                order | {"is_returned": int(signals[order["order_id"]] >= cutoff)}
                for order in orders
            ]
        )

    actual = collect_by_key(relabel_by_risk_signal(spark, odd_shop, tmp_path / "out"))
    stored = collect_by_key(
        Store(spark, tmp_path / "out")
        .read("relabelled_orders")
        .drop("signal", "next_signal")
    )

    assert {key: row["signal"] for key, row in actual.items()} == pytest.approx(
        signals, abs=2e-9
    )
    assert stored == {order["order_id"]: order for order in orders}
    assert all(
        (row["label"], row["prior_return_rate"])
        == (stored[key]["is_returned"], stored[key]["hist_return_rate"])
        for key, row in actual.items()
    )
