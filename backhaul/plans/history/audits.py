"""Audit reports for manually verifying customer history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.features.history import with_lifetime_history
from backhaul.functions.draws import random_bits
from backhaul.functions.sql import aliased_exprs, is_in, aliased_columns
from backhaul.operators.joins import top_n_per_key
from backhaul.operators.star import ORDER_SEQUENCE
from backhaul.roles import DEFAULT_SEED, LABEL
from backhaul.runtime import run_concurrently, create_local_df
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history

MAX_EVIDENCE_ORDERS = 12
BUSIEST_CUSTOMERS = 5
MIXED_CUSTOMERS = 10

_TOTALS = {"total_orders": "count(1)", "return_count": f"sum({LABEL})"}


def audit_stored_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each dated order's stored counters against values recomputed from earlier orders only.

    Writes ``order_checks``, the ``customer_checks`` rollup and a ``verdict`` stating whether all values match.
    """
    store = Store(spark, out_dir)
    rate_error = "abs(hist_return_rate - prior_return_rate)"
    checks = with_lifetime_history(
        read_history(spark, data_dir).filter("order_date IS NOT NULL")
    ).selectExpr(
        "order_id",
        "customer_id",
        "prior_orders",
        "prior_returns",
        *aliased_exprs(
            {
                "expected_rate": "prior_return_rate",
                "running_rate": f"(prior_returns + {LABEL}) / (prior_orders + 1)",
                "count_match": "hist_order_count = prior_orders",
                "rate_match": f"{rate_error} <= 0.0001D + 0.00001D * prior_return_rate",
                "formula": "concat(prior_returns, '/', prior_orders)",
                "rate_error": rate_error,
            }
        ),
        LABEL,
    )
    checks = store.write("order_checks", checks)
    customer_checks = checks.groupBy("customer_id").agg(
        *aliased_columns(
            {
                "orders_checked": "count(1)",
                "return_count": f"sum({LABEL})",
                "final_rate": f"avg({LABEL})",
                "largest_rate_error": "max(rate_error)",
            }
        )
    )
    totals = checks.agg(
        *aliased_columns(
            {
                "orders_checked": "count(1)",
                "count_mismatches": "count_if(NOT count_match)",
                "rate_mismatches": "count_if(NOT rate_match)",
                "unverifiable": "count_if(count_match IS NULL OR rate_match IS NULL)",
                "all_counts_match": "count_if(NOT count_match) = 0",
                "all_rates_match": "count_if(NOT rate_match) = 0",
            }
        )
    )
    summary, _ = run_concurrently(
        spark, totals.first, lambda: store.write("customer_checks", customer_checks)
    )
    store.write_document("verdict", summary.asDict())
    return checks.drop("rate_error", LABEL)


def customer_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and returns per customer, listing the first twelve returned and first twelve kept order ids."""
    orders = read_history(spark, data_dir)
    sort_key = f"struct({', '.join(ORDER_SEQUENCE)})"
    summary = orders.groupBy("customer_id").agg(
        *aliased_columns(
            {
                "customer_name": f"min_by(customer_name, {sort_key}) FILTER (WHERE customer_name IS NOT NULL)",
                **_TOTALS,
                "return_rate": f"sum({LABEL}) / count(1)",
                "formula": f"concat(sum({LABEL}), '/', count(1))",
                "first_order_date": "min(order_date)",
                "last_order_date": "max(order_date)",
            }
        )
    )

    def concat_order_ids(label: int) -> str:
        sorted_orders = f"sort_array(collect_list(IF({LABEL} = {label}, struct(place, order_id), NULL)))"
        return f"array_join({sorted_orders}.order_id, ', ')"

    first_orders = top_n_per_key(
        orders, ["customer_id", LABEL], ORDER_SEQUENCE, MAX_EVIDENCE_ORDERS, "place"
    )
    order_id_lists = first_orders.groupBy("customer_id").agg(
        *aliased_columns(
            {
                "returned_order_ids": concat_order_ids(1),
                "kept_order_ids": concat_order_ids(0),
            }
        )
    )
    return summary.join(order_id_lists, "customer_id")


def audit_customer_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select the top five customers by order count and ten random others with both returned and kept orders.

    Writes ``sample`` and ``sample_orders``, which holds each selected customer's first twelve orders.
    """
    orders = read_history(spark, data_dir)
    totals = orders.groupBy("customer_id").agg(*aliased_columns(_TOTALS))
    by_volume = totals.orderBy(
        F.desc("total_orders"), F.desc("return_count"), "customer_id"
    )
    randomized = totals.filter("return_count BETWEEN 1 AND total_orders - 1").orderBy(
        F.expr(random_bits("customer_id", "audit", seed)), "customer_id"
    )
    top_customers, candidates = run_concurrently(
        spark,
        by_volume.limit(BUSIEST_CUSTOMERS).collect,
        randomized.limit(BUSIEST_CUSTOMERS + MIXED_CUSTOMERS).collect,
    )
    mixed_customers = [row for row in candidates if row not in top_customers][
        :MIXED_CUSTOMERS
    ]
    sample_rows = [("top_volume", *row) for row in top_customers] + [
        ("mixed_sample", *row) for row in mixed_customers
    ]
    sample = create_local_df(
        spark,
        [(i, *row) for i, row in enumerate(sample_rows, 1)],
        "pick_no int, reason string, customer_id string, total_orders bigint, return_count bigint",
    )
    sample_orders = orders.filter(
        is_in(
            "customer_id", [row.customer_id for row in top_customers + mixed_customers]
        )
    ).select(
        "customer_id",
        "order_id",
        "order_date",
        "hist_order_count",
        "hist_return_rate",
        LABEL,
    )
    first_orders = top_n_per_key(
        sample_orders, ["customer_id"], ORDER_SEQUENCE, MAX_EVIDENCE_ORDERS, "order_no"
    )
    return Store(spark, out_dir).write_all(
        {"sample": sample, "sample_orders": first_orders}
    )["sample"]
