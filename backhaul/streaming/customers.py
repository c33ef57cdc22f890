"""Customer tables maintained incrementally from the order feed.

Each job processes all available data and returns its table. Rerun it with the same ``out_dir`` to resume; the
result is independent of arrival order and batch boundaries. A customer's orders are never held in a single task's
state because of skew: one reseller may place a third of all orders. Instead, counts are added to the stored totals,
and non-additive metrics are recomputed for the affected customers with the batch operators.
"""

from pyspark.sql import DataFrame, SparkSession

from backhaul.features.history import (
    CUSTOMER_KEY,
    LIFETIME_COLUMNS,
    with_lifetime_history,
)
from backhaul.functions.dates import week_end
from backhaul.functions.numbers import from_cents, ratio_or_zero, to_units
from backhaul.functions.sql import aliased_columns, with_sql_columns
from backhaul.operators.joins import semi_join, lookup
from backhaul.roles import LABEL, ROW_IDS
from backhaul.runtime import checkpoint
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history
from backhaul.streaming.feed import MicroBatch, follow, read_order_stream
from backhaul.streaming.tables import OrderIndex, StreamTable

_COUNT_AGGREGATIONS = {
    "order_count": "count(order_id)",
    "return_count": f"count_if({LABEL} = 1)",
}


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each order's lifetime customer history using only the stream.

    A late order is inserted in event-time order, and the customer's rows from that point on are rewritten.
    """
    store = Store(spark, out_dir).within("customer_history")

    def compute_updates(batch: MicroBatch) -> DataFrame:
        affected_customers_df = batch.orders.groupBy(CUSTOMER_KEY).agg(
            *aliased_columns({"changed_from": "min(order_date)", "is_affected": "true"})
        )
        history_df = with_lifetime_history(
            lookup(
                batch.so_far(batch.orders), affected_customers_df, CUSTOMER_KEY
            ).filter("is_affected")
        )
        updates_df = history_df.filter(
            "order_date >= changed_from OR order_date IS NULL"
        )
        return updates_df.select("order_id", CUSTOMER_KEY, *LIFETIME_COLUMNS)

    stream_df = read_order_stream(spark, data_dir, files_per_batch).select(
        *ROW_IDS, "product_id", LABEL
    )
    return follow(
        stream_df, store, StreamTable(store, "rows", keys=["order_id"]), compute_updates
    )


def compute_customer_totals(orders_df: DataFrame) -> DataFrame:
    """Aggregate orders into one feature store row per customer. Rows with a null order ID do not count as orders."""
    return orders_df.groupBy(CUSTOMER_KEY).agg(
        *aliased_columns(
            _COUNT_AGGREGATIONS
            | {
                "return_rate": ratio_or_zero(
                    _COUNT_AGGREGATIONS["return_count"],
                    _COUNT_AGGREGATIONS["order_count"],
                ),
                "spend_sum": from_cents(f"sum({to_units('total_amount', 2)})"),
                "product_count": "count(DISTINCT product_id)",
                "last_order_date": "max(order_date)",
            }
        )
    )


def stream_feature_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert per-customer totals from the stream, after an initial load from the order history.

    A streamed order replaces the historical order with the same ID, even if that belonged to another customer.
    """
    store = Store(spark, out_dir).within("feature_store")
    columns = (*ROW_IDS, "product_id", "total_amount", LABEL)
    history_df = read_history(spark, data_dir).select(*columns)
    customer_index = OrderIndex(history_df, CUSTOMER_KEY, store)
    order_id_index = OrderIndex(
        history_df.select("order_id", CUSTOMER_KEY), "order_id", store
    )
    totals_table = StreamTable(store, "customers", [CUSTOMER_KEY])
    superseded_table = StreamTable(store, "retired", cluster_by=CUSTOMER_KEY)
    if totals_table.is_empty():
        totals_table.write(0, compute_customer_totals(history_df))

    def compute_updates(batch: MicroBatch) -> DataFrame:
        superseded_df = superseded_table.write(
            batch.number,
            order_id_index.near(batch.orders).join(
                batch.orders, "order_id", "left_semi"
            ),
        )
        affected_customers_df = checkpoint(
            batch.orders.select(CUSTOMER_KEY)
            .union(superseded_df.select(CUSTOMER_KEY))
            .distinct()
        )
        affected_history_df = semi_join(
            customer_index.near(affected_customers_df),
            affected_customers_df,
            CUSTOMER_KEY,
        )
        active_history_df = affected_history_df.join(
            superseded_table.near(affected_customers_df, batch.number),
            "order_id",
            "left_anti",
        )
        orders_df = active_history_df.unionByName(
            semi_join(
                batch.so_far(affected_customers_df), affected_customers_df, CUSTOMER_KEY
            )
        )
        # Emit a row of zeros for customers with no remaining orders, so it overwrites their previous totals.
        return compute_customer_totals(
            orders_df.unionByName(affected_customers_df, allowMissingColumns=True)
        )

    stream_df = read_order_stream(spark, data_dir, files_per_batch).select(*columns)
    return follow(stream_df, store, totals_table, compute_updates).filter(
        "order_count > 0"
    )


def stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain order and return counts per customer and order week (Monday to Sunday). Weeks are never finalized.

    Each batch adds its counts to the totals as of the previous batch, so a replay does not double count orders.
    """
    store = Store(spark, out_dir).within("weekly_activity")
    keys = [CUSTOMER_KEY, "week_end"]
    weekly_table = StreamTable(store, "weeks", keys, cluster_by=CUSTOMER_KEY)

    def compute_updates(batch: MicroBatch) -> DataFrame:
        batch_counts_df = (
            with_sql_columns(batch.orders, {"week_end": week_end("order_date")})
            .groupBy(*keys)
            .agg(*aliased_columns(_COUNT_AGGREGATIONS))
        )
        previous_counts_df = weekly_table.near(batch.orders, batch.number - 1)
        if previous_counts_df is None:
            return batch_counts_df
        joined_df = batch_counts_df.alias("added").join(
            previous_counts_df.alias("stored"), keys, "left"
        )
        return joined_df.selectExpr(
            *keys,
            *(
                f"added.{name} + zeroifnull(stored.{name}) AS {name}"
                for name in _COUNT_AGGREGATIONS
            ),
        )

    stream_df = (
        read_order_stream(spark, data_dir, files_per_batch)
        .filter("order_date IS NOT NULL")
        .select(*ROW_IDS, LABEL)
    )
    return follow(stream_df, store, weekly_table, compute_updates)
