"""Streaming feature computation and scoring for orders, sharing code with the batch jobs."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backhaul.features.history import CUSTOMER_KEY, strict_history
from backhaul.functions.sql import literal, with_sql_columns
from backhaul.models.risk_model import RiskModel
from backhaul.plans.training.scoring import SERVING_LEARNER, Shop, train_serving_model
from backhaul.roles import DEFAULT_SEED, LABEL, ROW_IDS
from backhaul.runtime import checkpoint, run_concurrently
from backhaul.sources.schemas import MONEY_TYPE
from backhaul.sources.store import Store
from backhaul.sources.tables import read_deduplicated
from backhaul.streaming.feed import MicroBatch, follow, read_order_stream
from backhaul.streaming.tables import OrderIndex, StreamTable

SCORE_TOLERANCE = 1e-9

# SQL expressions used to fill null order fields.
ORDER_DEFAULTS = {
    "quantity": "1",
    "total_amount": f"CAST(0 AS {MONEY_TYPE})",
    "delivery_time_expected_days": "3",
    "order_hour": "hour(order_date)",
}


def _make_batch_history_filter(
    shop: Shop, store: Store
) -> Callable[[MicroBatch], Shop]:
    """Return a function that prunes the shop's history to the buckets of a batch's customers."""
    index = OrderIndex(
        shop.history.select(*ROW_IDS, "total_amount", "return_date", LABEL),
        CUSTOMER_KEY,
        store,
    )
    return lambda batch: replace(shop, history=index.near(batch.orders))


def stream_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Store each new order's feature snapshot: lookup attributes, defaults for nulls and prior customer history."""
    store = Store(spark, out_dir).within("feature_snapshots")
    shop = Shop.read(spark, data_dir)
    get_batch_shop = _make_batch_history_filter(shop, store)

    def build_snapshots(batch: MicroBatch) -> DataFrame:
        return (
            get_batch_shop(batch)
            .describe(batch.orders, partial(strict_history, windows=[90]))
            .selectExpr(
                "order_id",
                "membership_tier",
                "category",
                "courier_type",
                "promo_type",
                *(
                    f"coalesce({name}, {default}) AS {name}"
                    for name, default in ORDER_DEFAULTS.items()
                ),
                "hist_order_count",
                "hist_return_rate",
                "hist_order_count_90d",
                "hist_return_rate_90d",
            )
        )

    return follow(
        read_order_stream(spark, data_dir, files_per_batch),
        store,
        StreamTable(store, "snapshots"),
        build_snapshots,
    )


def score_new_orders(
    stream: DataFrame, shop: Shop, model: RiskModel, store: Store
) -> DataFrame:
    """Score the stream's unprocessed orders, storing each score with its feature snapshot and the threshold."""
    get_batch_shop = _make_batch_history_filter(shop, store)

    def score_micro_batch(batch: MicroBatch) -> DataFrame:
        scored = get_batch_shop(batch).score(batch.orders, model)
        return with_sql_columns(
            scored,
            {"threshold": literal(model.threshold), "risk_label": model.verdict()},
        )

    return follow(stream, store, StreamTable(store, "scores"), score_micro_batch)


def stream_score_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score the order stream with the saved ``model`` and report whether each score matches a batch run.

    If ``out_dir`` has no model, one is trained on the order history and reused when the stream resumes.
    """
    store = Store(spark, out_dir)
    shop = Shop.read(spark, data_dir)
    if not store.has("model"):
        train_serving_model(shop.history, store, SERVING_LEARNER, 0.5, DEFAULT_SEED)
    model = RiskModel.load(store)

    def run_batch_scoring() -> DataFrame:
        scored = shop.score(
            checkpoint(read_deduplicated(spark, data_dir, "shop_orders")), model
        )
        return checkpoint(
            scored.selectExpr("order_id", "probability AS batch_probability")
        )

    stream = read_order_stream(spark, data_dir, files_per_batch)
    stream_scores, batch_scores = run_concurrently(
        spark,
        lambda: score_new_orders(stream, shop, model, store.within("order_scores")),
        run_batch_scoring,
    )
    return stream_scores.join(batch_scores, "order_id", "left").selectExpr(
        "order_id",
        "probability AS realtime_probability",
        "batch_probability",
        f"coalesce(abs(probability - batch_probability) <= {SCORE_TOLERANCE}D, false) AS scores_agree",
        "risk_label",
    )
