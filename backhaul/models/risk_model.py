"""Training, scoring and persistence for return-risk models."""

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.ml import Model, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from backhaul.functions.sql import literal, with_sql_columns
from backhaul.models.boosting import BinnedRows, Ensemble, Fit, fit_ensembles
from backhaul.models.encoding import FeatureEncoder
from backhaul.models.extra_trees import Woodland
from backhaul.models.learners import WEIGHT, Boosted, ExtraTrees, Learner
from backhaul.models.random_cuts import Rules
from backhaul.operators.resampling import class_sizes
from backhaul.roles import DEFAULT_SEED, LABEL
from backhaul.runtime import (
    checkpoint,
    checkpoint_in_order,
    run_concurrently,
    map_concurrently,
)
from backhaul.sources.store import Store

# Derive the partition count from the workload, never the cluster size, because random sampling depends on partitioning.
_SMALL_TASKS = 8
_SMALL_TASK_WORK = 25_000
_LARGE_TASK_WORK = 2_000_000
# Cap rows per task: even when rows are cheap for the learner, the task must sort them and hold them in memory.
_MOST_TASK_ROWS = 250_000

_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": LABEL,
    "probabilityCol": "_chances",
    "rawPredictionCol": "_margins",
    "predictionCol": "_class",
}


@dataclass(frozen=True)
class RiskModel:
    """A feature encoder, classifier and decision threshold. ``notes`` holds metadata saved with the model."""

    encoder: FeatureEncoder
    classifier: Ensemble | Woodland | Model
    threshold: float = 0.5
    notes: dict = field(default_factory=dict)

    @staticmethod
    def fit(
        learner: Learner,
        encoder: FeatureEncoder,
        encoded_df: DataFrame,
        balance: float | None = None,
        seed: int = DEFAULT_SEED,
    ) -> "RiskModel":
        """Fit a single model on encoded rows. Shorthand for ``TrainingSet.fit`` when the data is not reused."""
        return TrainingSet(encoder, encoded_df).fit(learner, balance, seed)

    @property
    def family(self) -> str:
        """The name of the learner."""
        return self.notes["learner"]

    @property
    def features(self) -> list[str]:
        """The model's input columns."""
        return self.encoder.features

    def score(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Add each row's predicted return probability as column ``name``."""
        return self.score_points(self.encoder.encode(rows), name).select(
            *rows.columns, name
        )

    def score_points(
        self, encoded_df: DataFrame, name: str = "probability"
    ) -> DataFrame:
        """Add the predicted return probability to rows that are already encoded."""
        if isinstance(self.classifier, Ensemble):
            return encoded_df.withColumn(name, self.classifier.probability())
        if isinstance(self.classifier, Woodland):
            return self.classifier.score(encoded_df, name)
        scored_df = self.classifier.transform(
            self.encoder.with_vector(encoded_df, "_features")
        )
        return scored_df.select(
            *encoded_df.columns, vector_to_array("_chances")[1].alias(name)
        )

    def verdict(self, probability: str = "probability") -> str:
        """Build the SQL expression that thresholds a probability into 'return' or 'no_return'."""
        return f"IF({probability} >= {literal(self.threshold)}, 'return', 'no_return')"

    def tuned(self, threshold: float, **notes) -> "RiskModel":
        """Return a copy with the given decision threshold and additional metadata."""
        return replace(self, threshold=threshold, notes=self.notes | notes)

    def place_importances(self) -> list[float]:
        """Return each encoded feature's share of split gain (tree models) or absolute coefficient (linear models)."""
        if isinstance(self.classifier, Ensemble | Woodland):
            return self.classifier.importances().tolist()
        is_linear = hasattr(self.classifier, "coefficients")
        weights = (
            self.classifier.coefficients
            if is_linear
            else self.classifier.featureImportances
        )
        return [abs(weight) for weight in weights.toArray().tolist()]

    def feature_importances(self) -> dict[str, float]:
        """Return ``place_importances`` summed by source column and normalised, in descending order."""
        sums = dict.fromkeys(self.encoder.features, 0.0)
        for column, importance in zip(
            self.encoder.place_columns(), self.place_importances()
        ):
            sums[column] += importance
        total = math.fsum(sums.values())
        ranked = sorted(sums, key=lambda column: (-sums[column], column))
        return {
            column: sums[column] / total if total else 1 / len(sums)
            for column in ranked
        }

    def save(self, store: Store, name: str = "model") -> None:
        """Save the model as ``name``, overwriting any existing one."""
        document = {
            "classifier": type(self.classifier).__name__,
            "threshold": self.threshold,
            "features": self.encoder.features,
            "notes": self.notes,
        }
        with store.replacing(name, document) as model_dir:
            model_store = Store(store.spark, model_dir)
            self.encoder.save(model_store)
            if isinstance(self.classifier, Ensemble):
                model_store.write_document("classifier", self.classifier.to_document())
            elif isinstance(self.classifier, Woodland):
                self.classifier.save(model_store, "classifier")
            else:
                self.classifier.save(f"{model_dir}/classifier")

    @classmethod
    def load(cls, store: Store, name: str = "model") -> "RiskModel":
        """Load the model last saved as ``name``."""
        document = store.read_document(name)
        model_store = Store(store.spark, store.location(name))
        if document["classifier"] == Ensemble.__name__:
            classifier = Ensemble.from_document(model_store.read_document("classifier"))
        elif document["classifier"] == Woodland.__name__:
            classifier = Woodland.load(model_store, "classifier")
        else:
            classifier = getattr(classification, document["classifier"]).load(
                f"{model_store.root}/classifier"
            )
        return cls(
            FeatureEncoder.load(model_store),
            classifier,
            document["threshold"],
            document["notes"],
        )


class TrainingSet:
    """Encoded training data, checkpointed and binned once for reuse across fits. Every fit uses every row."""

    def __init__(self, encoder: FeatureEncoder, encoded_df: DataFrame):
        self.encoder = encoder
        self.points = checkpoint(encoded_df)
        self.kept, self.returned = class_sizes(self.points)
        self.rows = self.kept + self.returned

    def fit(
        self, learner: Learner, balance: float | None = None, seed: int = DEFAULT_SEED
    ) -> RiskModel:
        """Fit a single model using ``fit_models``."""
        return fit_models([Lesson(self, learner, balance)], seed)[0]

    @cached_property
    def binned(self) -> BinnedRows:
        """The encoded rows with their histogram bins for boosting."""
        one_hot_widths = list(self.encoder.indicators.values())
        return BinnedRows.of(
            self.points, len(self.encoder.measures), one_hot_widths, self.rows
        )

    def estimate(self, learner: Learner, weight: float, seed: int) -> Woodland | Model:
        """Fit a non-boosted classifier, using ``weight`` as the class weight of returned orders."""
        if isinstance(learner, ExtraTrees):
            widths = [1] * len(self.encoder.measures) + list(
                self.encoder.indicators.values()
            )
            rules = Rules(
                learner,
                len(self.encoder.measures),
                np.arange(len(widths)).repeat(widths),
                weight,
            )
            return Woodland.fit(self.points, rules, self.rows, self.returned, seed)
        # Partition and sort by order id so bagging is reproducible, and checkpoint because training makes many passes.
        cost = self.rows * learner.row_cost
        num_partitions = max(
            min(math.ceil(cost / _SMALL_TASK_WORK), _SMALL_TASKS),
            math.ceil(cost / _LARGE_TASK_WORK),
        )
        num_partitions = max(num_partitions, math.ceil(self.rows / _MOST_TASK_ROWS))
        partitioned_df = self.points.repartition(
            num_partitions, "order_id"
        ).sortWithinPartitions("order_id", "point")
        weighted_df = with_sql_columns(
            partitioned_df, {WEIGHT: f"IF({LABEL} = 1, {literal(weight)}, 1D)"}
        )
        train_df = self.encoder.with_vector(weighted_df, "_features").select(
            "_features", LABEL, WEIGHT
        )
        estimator = learner.estimator(self.encoder.width, seed)
        param_map = {
            estimator.getParam(param): column
            for param, column in _COLUMN_PARAMS.items()
        }
        return estimator.fit(checkpoint_in_order(train_df), param_map)


class Lesson(NamedTuple):
    """A model to fit. ``balance``, if set, is the ratio of total positive (returned) to total negative weight."""

    training: TrainingSet
    learner: Learner
    balance: float | None = None

    @property
    def weight(self) -> float:
        """The positive class weight, relative to a negative class weight of 1."""
        negatives = self.training.kept
        positives = self.training.returned
        return (
            1.0
            if self.balance is None or not negatives
            else self.balance * negatives / max(positives, 1)
        )

    def as_fit(self, seed: int) -> Fit:
        """Build the spec for ``fit_ensembles``, with the weighted log-odds of a return as the base margin."""
        base_margin = math.log(
            (self.weight * self.training.returned + 0.5) / (self.training.kept + 0.5)
        )
        return Fit(self.training.binned, self.learner, self.weight, base_margin, seed)


def fit_models(specs: Sequence[Lesson], seed: int = DEFAULT_SEED) -> list[RiskModel]:
    """Fit several models concurrently. Boosted models share passes over the data, and therefore ``train_seconds``.

    Given single-class data, boosting produces a constant model; other learners raise ``ValueError``.
    """
    for training, learner, _ in specs:
        if not (
            training.rows
            if isinstance(learner, Boosted)
            else training.kept and training.returned
        ):
            raise ValueError(
                f"Training needs both classes: got {training.kept} kept, {training.returned} returned."
            )
    if not specs:
        return []
    spark = specs[0].training.points.sparkSession
    boosted_indices = [
        i for i, spec in enumerate(specs) if isinstance(spec.learner, Boosted)
    ]

    def build_model(index: int, classifier, start_time: float) -> RiskModel:
        training, learner, _ = spec = specs[index]
        notes = {
            "learner": type(learner).__name__,
            "settings": asdict(learner),
            "seed": seed,
            "training_rows": training.rows,
            "positive_weight": spec.weight,
            "train_seconds": time.perf_counter() - start_time,
        }
        boosting_notes = (
            {"trees_grown": len(classifier.trees)}
            if isinstance(learner, Boosted)
            else {}
        )
        return RiskModel(training.encoder, classifier, notes=notes | boosting_notes)

    def fit_boosted_models() -> dict[int, RiskModel]:
        start_time = time.perf_counter()
        map_concurrently(
            spark,
            lambda training: training.binned,
            {specs[i].training for i in boosted_indices},
        )
        ensembles = fit_ensembles([specs[i].as_fit(seed) for i in boosted_indices])
        return {
            i: build_model(i, ensemble, start_time)
            for i, ensemble in zip(boosted_indices, ensembles)
        }

    def fit_single_model(index: int) -> dict[int, RiskModel]:
        start_time = time.perf_counter()
        spec = specs[index]
        return {
            index: build_model(
                index,
                spec.training.estimate(spec.learner, spec.weight, seed),
                start_time,
            )
        }

    jobs = [
        partial(fit_single_model, i)
        for i in range(len(specs))
        if i not in boosted_indices
    ]
    models = {
        i: model
        for result in run_concurrently(spark, fit_boosted_models, *jobs)
        for i, model in result.items()
    }
    return [models[i] for i in range(len(specs))]


@dataclass(frozen=True)
class StackedModel:
    """A stacking ensemble: base models keyed by output column, and a meta-model that reads those columns."""

    bases: Mapping[str, RiskModel]
    combiner: RiskModel
    family: ClassVar[str] = "Stacked"

    @property
    def features(self) -> list[str]:
        """The distinct input columns across all base models."""
        return list(
            dict.fromkeys(
                name for base in self.bases.values() for name in base.features
            )
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add each base model's probability and the combined ``probability``."""
        for name, base in self.bases.items():
            rows = base.score(rows, name)
        return self.combiner.score(rows)

    def save(self, store: Store, name: str = "model") -> None:
        """Save the base models and the meta-model together as ``name``, overwriting any existing model."""
        models = {**self.bases, "combiner": self.combiner}
        with store.replacing(name, {"bases": list(self.bases)}) as model_dir:
            map_concurrently(
                store.spark,
                lambda key: models[key].save(Store(store.spark, model_dir), key),
                models,
            )

    @classmethod
    def load(cls, store: Store, name: str = "model") -> "StackedModel":
        """Load the model last saved as ``name``."""
        model_store = Store(store.spark, store.location(name))
        bases = {
            base_name: RiskModel.load(model_store, base_name)
            for base_name in store.read_document(name)["bases"]
        }
        return cls(bases, RiskModel.load(model_store, "combiner"))


def load_model(store: Store, name: str = "model") -> RiskModel | StackedModel:
    """Load the model last saved as ``name``, detecting its type from the saved metadata."""
    return (StackedModel if "bases" in store.read_document(name) else RiskModel).load(
        store, name
    )
