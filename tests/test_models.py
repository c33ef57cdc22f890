import itertools
import math
import time
from dataclasses import replace

import numpy as np
import pytest

from backhaul.models import risk_model
from backhaul.models.encoding import FeatureEncoder
from backhaul.models.learners import Boosted, Forest, Logistic, SearchSpace
from backhaul.models.risk_model import RiskModel, TrainingSet
from backhaul.runtime import create_local_df
from backhaul.sources.store import Store
from tests.support import SKEW_CONF, collect_by_key, collect_records, settings

SCHEMA = "order_id string, is_returned int, size double, colour string, noise double"
FEATURES = ["size", "colour", "noise"]


@pytest.fixture(scope="module")
def orders(spark):
    """Synthetic orders labelled as returned when large or red; 10% have a null size."""
    rng, rows = np.random.default_rng(5), []
    for i in range(600):
        size = float(rng.normal())
        colour = ["red", "blue", "it's", None][i % 4]
        rows.append(
            (
                str(i),
                int(size > 0.8 or colour == "red"),
                size if i % 10 else None,
                colour,
                1.0,
            )
        )
    return create_local_df(spark, rows, SCHEMA)


def test_encoder_imputes_nulls_and_ignores_unseen_categories(spark):
    train_df = create_local_df(
        spark,
        [
            ("a", 1, 1.0, "red", None),
            ("b", 0, 3.0, "blue", None),
            ("c", 0, None, None, None),
        ],
        SCHEMA,
    )
    test_df = create_local_df(
        spark, [("x", 0, None, "red", 5.0), ("y", 0, 3.0, "green", None)], SCHEMA
    )
    encoder = FeatureEncoder.fit(train_df, FEATURES, text="one_hot")

    def encode(feature_encoder: FeatureEncoder) -> list:
        vectors_df = feature_encoder.with_vector(
            feature_encoder.points(test_df), "vector"
        ).orderBy("order_id")
        return [row.vector.toArray().tolist() for row in vectors_df.collect()]

    assert encoder.place_names() == [
        "size",
        "noise",
        "colour=__MISSING__",
        "colour=blue",
        "colour=red",
    ]
    assert encode(encoder) == [
        [0, 5, 0, 0, 1],
        [pytest.approx(math.sqrt(1.5)), 0, 0, 0, 0],
    ]
    assert encode(encoder.only_places([4, 1])) == [[5, 1], [0, 0]]
    assert encode(encoder.without_first_levels())[0] == [0, 5, 0, 1]
    (red,), (green,) = encode(replace(encoder, text="target").only(["colour"]))
    assert red > 0 == green


@pytest.mark.parametrize("text", ["target", "one_hot"])
def test_inlined_and_joined_vocabularies_produce_same_encoding(spark, text):
    colours = ["it's", 'a "b" \\', "${x}", "é😀\n", "", None, "null"]
    df = create_local_df(
        spark,
        [(str(n), n % 2, 1.0, colour, 1.0) for n, colour in enumerate(colours)],
        SCHEMA,
    )
    encoder = FeatureEncoder.fit(df.filter("order_id != '6'"), FEATURES, text)
    inlined = collect_by_key(encoder.points(df))
    with settings(spark, SKEW_CONF):
        assert collect_by_key(replace(encoder).points(df)) == inlined


def test_fit_rejects_single_class_training_data(orders):
    encoder = FeatureEncoder.fit(orders, ["noise"])
    with pytest.raises(ValueError, match="both classes"):
        RiskModel.fit(
            Logistic(), encoder, encoder.points(orders.filter("is_returned = 0"))
        )


def test_hyperparameter_candidates_are_deterministic_distinct_and_cover_search_space():
    space = SearchSpace()
    candidates = space.propose(12, seed=42)

    assert candidates == space.propose(12, seed=42) != space.propose(12, seed=1)
    assert len(set(candidates)) == 12
    assert {trial.max_depth for trial in candidates} == {3, 4, 5, 6}
    for param, (lower, upper) in vars(space).items():
        assert all(lower <= getattr(trial, param) <= upper for trial in candidates)


def test_encoder_learns_rare_category_and_imputes_median_without_training_nulls(
    spark, tmp_path
):
    train_df = spark.range(10_000).selectExpr(
        "string(id) AS order_id",
        "int(id % 4 = 0) AS is_returned",
        "IF(id = 0, 1e9, 2D) AS size",
        "IF(id = 0, 'rare', 'plain') AS colour",
    )
    FeatureEncoder.fit(train_df, ["size", "colour"], text="one_hot").save(
        Store(spark, tmp_path)
    )
    encoder = FeatureEncoder.load(Store(spark, tmp_path))
    rare_df = train_df.filter("colour = 'rare'")
    rate_offsets = np.array([0.75 / 11, -0.75 / 10_009])

    assert (
        encoder.place_names()[encoder.points(rare_df).first().slots[0]] == "colour=rare"
    )
    assert replace(encoder, text="target").points(rare_df).first().point[
        1
    ] == pytest.approx(
        rate_offsets[0] / math.sqrt(rate_offsets**2 @ [0.0001, 0.9999])
    )
    assert encoder.scales["size"].fill == 2


def test_boosted_stump_matches_hand_computed_newton_step(spark):
    rows = [
        (str(n), label, float(n >= 4), None, None)
        for n, label in enumerate([0, 0, 0, 1, 1, 1, 1, 0])
    ]
    df = create_local_df(spark, rows, SCHEMA)
    encoder = FeatureEncoder.fit(df, ["size"])
    model = RiskModel.fit(
        Boosted(1, 1, 0.5, subsample=1.0, min_leaf_rows=1), encoder, encoder.points(df)
    )

    # Each leaf has a gradient sum of 1 or -1 and a Hessian sum of 1, to which L2 regularisation adds 1.
    expected = [1 / (1 + math.exp(0.25))] * 4 + [1 / (1 + math.exp(-0.25))] * 4
    assert [
        row["probability"] for row in collect_records(model.score(df))
    ] == pytest.approx(expected)


def test_forest_is_independent_of_shuffle_partition_count(spark, orders):
    encoder = FeatureEncoder.fit(orders, FEATURES, text="one_hot")

    def compute_importances(num_partitions: int) -> list[float]:
        with settings(
            spark, SKEW_CONF | {"spark.sql.shuffle.partitions": num_partitions}
        ):
            return RiskModel.fit(
                Forest(5, 3, 5), encoder, encoder.points(orders)
            ).place_importances()

    assert compute_importances(4) == compute_importances(16)


def test_forest_caches_node_ids_without_changing_trees(orders, monkeypatch):
    encoder = FeatureEncoder.fit(orders, FEATURES, text="one_hot")
    learner = Forest(5, 4, 5)
    training_set = TrainingSet(encoder, encoder.points(orders))
    original_estimator = Forest.estimator
    cached_model = training_set.fit(learner, balance=1).classifier
    monkeypatch.setattr(
        Forest,
        "estimator",
        lambda *args: original_estimator(*args).setCacheNodeIds(False),
    )
    uncached_model = training_set.fit(learner, balance=1).classifier

    assert cached_model.getCacheNodeIds() and not uncached_model.getCacheNodeIds()
    assert (
        cached_model.toDebugString.splitlines()[1:]
        == uncached_model.toDebugString.splitlines()[1:]
    )
    assert cached_model.featureImportances == uncached_model.featureImportances


def test_boosting_without_positive_labels_predicts_constant_low_probability(orders):
    encoder = FeatureEncoder.fit(orders, FEATURES)
    model = RiskModel.fit(
        Boosted(5), encoder, encoder.points(orders.filter("is_returned = 0")), balance=4
    )
    (probability,) = {
        row["probability"] for row in collect_records(model.score(orders))
    }
    assert (
        probability < 0.01
        and model.notes["positive_weight"] == 4 * model.notes["training_rows"]
    )


def test_linear_fit_caps_rows_per_partition_without_changing_coefficients(
    orders, monkeypatch
):
    encoder = FeatureEncoder.fit(orders, FEATURES)
    partition_counts = []
    original_checkpoint = risk_model.checkpoint_in_order

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(risk_model, "checkpoint_in_order", checkpoint_spy)
    training_set = TrainingSet(encoder, encoder.points(orders))
    baseline_model = training_set.fit(Logistic())
    monkeypatch.setattr(risk_model, "_MOST_TASK_ROWS", 60)

    assert training_set.fit(Logistic()).place_importances() == pytest.approx(
        baseline_model.place_importances(), abs=1e-9
    )
    assert partition_counts == [1, 10]
