import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier

from backhaul.models.stages import TabularPreprocessor
from backhaul.plans.preparation.inputs import PRODUCTION_INPUTS, prepare_model_inputs
from backhaul.runtime import create_local_df
from backhaul.sources.schemas import ORDER_HISTORY_SCHEMA
from tests.support import collect_by_key, collect_records, run_sql

SCHEMA = (
    "order_id string, came_back int, colour string, size double, refund_amount double"
)
ORDERS = [
    ("a", 1, "red", 1.0, 9.0),
    ("b", 1, "red", None, 9.0),
    ("c", 0, None, 3.0, 0.0),
    ("d", 0, "blue", 8.0, 0.0),
]

INCOMING_ORDERS_SQL = """
    SELECT DISTINCT orders.*, buyer.*, product.* EXCLUDE (unit_price), couriers.*, promo_type,
           discount_rate AS promo_discount_rate
    FROM shop_orders AS orders
    LEFT JOIN shop_customers AS buyer USING (customer_id)
    LEFT JOIN shop_products AS product USING (product_id)
    LEFT JOIN couriers USING (courier_id)
    LEFT JOIN promotions USING (promo_id)
    ORDER BY order_id
"""


def test_pipeline_save_load_preserves_params_and_predictions(spark, tmp_path):
    orders_df = create_local_df(spark, ORDERS, SCHEMA)
    stage = TabularPreprocessor(labelCol="came_back")
    pipeline = Pipeline(stages=[stage, DecisionTreeClassifier(labelCol="came_back")])
    model = pipeline.fit(orders_df, {stage.smoothing: 0})
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    test_df = create_local_df(
        spark,
        [("x", "red", None), ("y", "green", 3.75)],
        "order_id string, colour string, size double",
    )
    predictions = loaded_model.transform(test_df).orderBy("order_id").collect()

    assert predictions == model.transform(test_df).orderBy("order_id").collect()
    assert (
        loaded_model.stages[0].getInputCols(),
        loaded_model.stages[0].getSmoothing(),
    ) == (["colour", "size"], 0)
    expected = [[1, -0.75 / np.std([1, 3, 3, 8])], [0, 0]]
    assert np.array([row.features.toArray() for row in predictions]) == pytest.approx(
        np.array(expected)
    )


def test_unfitted_preprocessor_reloads_and_handles_numeric_only_inputs(spark, tmp_path):
    TabularPreprocessor(
        inputCols=["size"], labelCol="came_back", outputCol="ready"
    ).save(str(tmp_path / "stage"))
    orders_df = create_local_df(spark, ORDERS, SCHEMA)
    prepared_df = (
        TabularPreprocessor.load(str(tmp_path / "stage"))
        .fit(orders_df)
        .transform(orders_df)
    )
    assert np.std([row.ready[0] for row in prepared_df.collect()]) == pytest.approx(1)


def test_rejects_inputs_with_target_leakage(spark):
    stage = TabularPreprocessor(
        inputCols=["size", "refund_amount", "came_back"], labelCol="came_back"
    )
    with pytest.raises(ValueError, match="came_back, refund_amount"):
        stage.fit(create_local_df(spark, ORDERS, SCHEMA))


def test_prepared_inputs_match_pandas_reference(spark, odd_shop):
    history_pdf, incoming_pdf = (
        pd.DataFrame(run_sql(query, odd_shop))
        for query in ("FROM order_history", INCOMING_ORDERS_SQL)
    )
    prepared_df = prepare_model_inputs(spark, odd_shop)
    actual_pdf = pd.DataFrame(collect_records(prepared_df.orderBy("order_id")))
    global_rate = history_pdf["is_returned"].mean()

    assert len(prepared_df.columns) == 32 and sorted(
        collect_by_key(prepared_df)
    ) == list(incoming_pdf["order_id"])
    for column in PRODUCTION_INPUTS:
        if ORDER_HISTORY_SCHEMA[column] == "string":
            groups = history_pdf["is_returned"].groupby(
                history_pdf[column].fillna("__MISSING__")
            )
            smoothed_rates = (groups.sum() + 10 * global_rate) / (groups.size() + 10)
            train_values, incoming_values = (
                pdf[column]
                .fillna("__MISSING__")
                .map(smoothed_rates)
                .fillna(global_rate)
                for pdf in (history_pdf, incoming_pdf)
            )
        else:
            median = np.nan_to_num(history_pdf[column].astype(float).median())
            train_values, incoming_values = (
                pdf[column].astype(float).fillna(median)
                for pdf in (history_pdf, incoming_pdf)
            )
        expected = (incoming_values - train_values.mean()) / (
            train_values.std(ddof=0) if train_values.nunique() > 1 else 1
        )
        assert list(actual_pdf[column]) == pytest.approx(
            list(expected), abs=1e-9
        ), column
