"""Rolling feature store: point-in-time snapshots of each entity's recent history, for lookup during scoring."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.numbers import from_cents, ratio_or_zero, to_units
from backhaul.functions.sql import aliased_columns, stack_expr
from backhaul.roles import LABEL, WINDOW_DAYS
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history

ENTITIES = {
    "customer": "customer_id",
    "product": "product_id",
    "category": "category",
    "courier": "courier_id",
}


def _timestamp_literal(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"


def snapshot_name(as_of: datetime) -> str:
    """Return the output name of the snapshot for ``as_of``."""
    return f"rolling_features-{as_of:%Y%m%dT%H%M%S%f}"


def rolling_snapshot(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate orders, spend and known returns over each window ending at ``as_of``, per entity with prior orders."""
    agg_exprs = {}
    for days in WINDOW_DAYS:
        start = f"{_timestamp_literal(as_of)} - INTERVAL {days} DAYS"
        order_count = f"count_if(order_date >= {start})"
        return_count = f"count_if({LABEL} = 1 AND return_date >= {start} AND return_date < {_timestamp_literal(as_of)})"
        agg_exprs |= {
            f"hist_order_count_{days}d": order_count,
            f"hist_return_count_{days}d": return_count,
            f"hist_return_rate_{days}d": ratio_or_zero(return_count, order_count),
            f"hist_spend_sum_{days}d": from_cents(
                f"sum(IF(order_date >= {start}, {to_units('total_amount', 2)}, 0))"
            ),
        }
    entity_orders = orders.filter(
        f"order_date < {_timestamp_literal(as_of)}"
    ).selectExpr(
        stack_expr(ENTITIES, "entity_type", "entity_id"),
        "order_date",
        "return_date",
        "total_amount",
        LABEL,
    )
    totals = (
        entity_orders.filter("entity_id IS NOT NULL")
        .groupBy("entity_type", "entity_id")
        .agg(*aliased_columns(agg_exprs))
    )
    return totals.selectExpr(
        "entity_type", "entity_id", f"{_timestamp_literal(as_of)} AS as_of", *agg_exprs
    )


def publish_rolling_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Publish 30- to 365-day rolling features for every customer, product, category and courier at ``as_of``.

    ``as_of`` defaults to the midnight after the latest order. The snapshot is sorted by entity and written under
    its ``snapshot_name``, so a rerun with the same timestamp overwrites only that snapshot.
    """
    orders = read_history(spark, data_dir)
    if as_of is None:
        (max_order_date,) = orders.selectExpr("max(order_date)").first()
        as_of = datetime.combine(
            max_order_date or datetime(1970, 1, 1), time()
        ) + timedelta(days=1)
    snapshot_time = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    snapshot = rolling_snapshot(orders, snapshot_time).orderBy(
        "entity_type", "entity_id"
    )
    return Store(spark, out_dir).write(snapshot_name(snapshot_time), snapshot)
