"""Preprocessing incoming orders into model inputs with a saved pipeline."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from backhaul.features import sets
from backhaul.models.stages import TabularPreprocessor
from backhaul.operators.star import attach_dimensions
from backhaul.plans.training.scoring import Shop
from backhaul.roles import LABEL
from backhaul.sources.schemas import ORDER_HISTORY_SCHEMA
from backhaul.sources.store import Store
from backhaul.sources.tables import read_deduplicated, read_table

_KNOWN_AT_ORDER_TIME = (
    sets.CUSTOMER
    + sets.PRODUCT
    + sets.COURIER
    + sets.PROMOTION
    + sets.SALE
    + sets.STORED_COUNTERS
)
PRODUCTION_INPUTS = [
    name for name in ORDER_HISTORY_SCHEMA if name in _KNOWN_AT_ORDER_TIME
]


def prepare_model_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classifier: Estimator | None = None,
) -> DataFrame:
    """Fit the production preprocessor and a classifier on the history, then reload them and transform the feed.

    Categorical columns are target-encoded with smoothed return rates, nulls are imputed with medians, and all 31
    inputs are standardized. Saves ``pipeline`` as one ``PipelineModel`` and writes the ``inputs`` table with the
    classifier's ``probability``.
    """
    store = Store(spark, out_dir)
    shop = Shop.read(spark, data_dir)
    classifier = classifier or LogisticRegression(
        labelCol=LABEL, regParam=0.01, tol=1e-4
    )
    pipeline = Pipeline(
        stages=[TabularPreprocessor(inputCols=PRODUCTION_INPUTS), classifier]
    )
    with store.replacing("pipeline") as model_path:
        pipeline.fit(shop.history.select("order_id", LABEL, *PRODUCTION_INPUTS)).save(
            model_path
        )

    raw_orders = read_table(spark, data_dir, "shop_orders")
    incoming = attach_dimensions(
        read_deduplicated(spark, data_dir, "shop_orders"),
        shop.dimensions,
        source=raw_orders,
    )
    scored = PipelineModel.load(model_path).transform(
        incoming.select("order_id", *PRODUCTION_INPUTS)
    )
    arrays = scored.select(
        "order_id",
        *[vector_to_array(name).alias(name) for name in ("features", "probability")],
    )
    feature_exprs = [
        f"features[{index}] AS {name}" for index, name in enumerate(PRODUCTION_INPUTS)
    ]
    prepared = arrays.selectExpr(
        "order_id", *feature_exprs, "coalesce(get(probability, 1), 0D) AS probability"
    )
    return store.write("inputs", prepared).drop("probability")
