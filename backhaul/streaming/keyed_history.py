"""Customer history from keyed streaming state.

State is keyed by customer and period, so a reseller's orders are spread over one key per period. A micro-batch
accesses only the keys of its own orders and reads no stored table. A late order updates the subsequent entries in its
period; later periods need no update, because the totals of earlier periods are added at read time.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from backhaul.features.history import CUSTOMER_KEY
from backhaul.functions.dates import to_micros, whole_days
from backhaul.functions.numbers import ratio_or_zero
from backhaul.functions.sql import aliased_exprs, flag, aliased_columns
from backhaul.operators.running import PRECEDING_ROWS_FRAME, over
from backhaul.roles import LABEL
from backhaul.runtime import STATE_SETTINGS, session_with, create_local_df
from backhaul.sources.schemas import to_ddl
from backhaul.sources.store import Store
from backhaul.streaming import period_ledger
from backhaul.streaming.feed import (
    process_available_batches,
    save_or_validate_settings,
    read_order_stream,
)
from backhaul.streaming.period_ledger import ENTRY_SCHEMA, PeriodLedger
from backhaul.streaming.tables import StreamTable

# Serialize this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(period_ledger)

_STATE_KEY = [CUSTOMER_KEY, "is_dated", "period"]
_UNDATED_SALT_BUCKETS = 1_024


def build_ledger_entries(orders: DataFrame, period_minutes: int) -> DataFrame:
    """Return a stream of new and updated ledger entries, each holding an order's history within its period."""
    order_micros = to_micros("order_date")
    period_micros = period_minutes * 60 * 10**6
    period = f"coalesce(({order_micros} - pmod({order_micros}, {period_micros}L)) div {period_micros}L, pmod(hash(order_id), {_UNDATED_SALT_BUCKETS}))"
    keyed_orders = orders.selectExpr(
        CUSTOMER_KEY,
        "order_id",
        *aliased_exprs(
            {
                "is_dated": "order_date IS NOT NULL",
                "period": period,
                "moment": f"coalesce({order_micros}, 0)",
                "returned": flag(f"{LABEL} = 1"),
                "product": "coalesce('#' || product_id, '')",
            }
        ),
    )
    return keyed_orders.groupBy(*_STATE_KEY).transformWithState(
        PeriodLedger(), to_ddl(ENTRY_SCHEMA), "Append", "None"
    )


def compute_lifetime_history(entries: DataFrame) -> DataFrame:
    """Compute each order's lifetime history from its latest entry. Window partitions have at most one row per period."""
    prior_periods_window = over([CUSTOMER_KEY], ["period"], PRECEDING_ROWS_FRAME)
    period_totals = (
        entries.filter("is_dated")
        .groupBy(*_STATE_KEY)
        .agg(
            *aliased_columns(
                {
                    "orders": "count(1)",
                    "returns": "sum(returned)",
                    "moment": "max(moment)",
                }
            )
        )
    )
    opening_totals = period_totals.selectExpr(
        *_STATE_KEY,
        *aliased_exprs(
            {
                "opening_orders": f"sum(orders) {prior_periods_window}",
                "opening_returns": f"sum(returns) {prior_periods_window}",
                "opening_moment": f"max(moment) {prior_periods_window}",
            }
        ),
    )
    prior_orders, prior_returns = (
        f"({name}_before + coalesce(opening_{name}, 0))"
        for name in ("orders", "returns")
    )
    has_product = "is_dated AND product != ''"
    partition_salt = f"IF({has_product} AND NOT is_repeat, NULL, order_id)"
    first_period = (
        f"min(period) OVER (PARTITION BY {CUSTOMER_KEY}, product, {partition_salt})"
    )
    gap_days = whole_days("moment - IF(orders_before > 0, previous, opening_moment)")
    return entries.join(opening_totals, _STATE_KEY, "left").selectExpr(
        "order_id",
        CUSTOMER_KEY,
        *aliased_exprs(
            {
                "prior_orders": prior_orders,
                "prior_returns": prior_returns,
                "prior_return_rate": ratio_or_zero(prior_returns, prior_orders),
                "days_since_prior_order": f"coalesce({gap_days}, -1)",
                "bought_before": flag(
                    f"{has_product} AND (is_repeat OR {first_period} < period)"
                ),
            }
        ),
    )


def stream_stateful_customer_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_minutes: int = 24 * 60,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each order's lifetime customer history in a state store. Per-batch cost depends only on the batch.

    The result matches a batch run over all received orders, even with late or duplicate deliveries. A single task
    processes a customer's orders for a period, so size ``period_minutes`` for the busiest customer; it can't change later.
    """
    store = Store(spark, out_dir).within("stateful_history")
    save_or_validate_settings(store, {"period_minutes": period_minutes})
    table = StreamTable(store, "entries", keys=["order_id"])
    orders = read_order_stream(
        session_with(spark, STATE_SETTINGS), data_dir, files_per_batch
    )
    process_available_batches(
        build_ledger_entries(orders, period_minutes),
        store,
        lambda entries, batch_id: table.write(batch_id + 1, entries),
    )
    return compute_lifetime_history(
        create_local_df(spark, [], to_ddl(ENTRY_SCHEMA))
        if table.is_empty()
        else table.read()
    )
