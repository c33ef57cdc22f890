"""Hyperparameters for each model family. All except boosting and extra trees map to a ``pyspark.ml`` estimator.

An estimator's ``row_cost`` is the relative cost of a row in one pass, which determines how finely to partition the data.
"""

import math
import random
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml import classification

from backhaul.models.random_cuts import ExtraTrees
from backhaul.models.trees import Boosted

# The sample weight column in an estimator's training data.
WEIGHT = "_weight"

_INTEGER_PARAMS = ("tree_count", "max_depth", "min_child_weight")


@dataclass(frozen=True)
class Forest:
    """A random forest."""

    tree_count: int = 100
    max_depth: int = 10
    min_leaf_rows: int = 50
    row_cost: ClassVar[int] = 8

    def estimator(self, num_features: int, seed: int):
        """Build the estimator. Node IDs are cached so rows don't traverse the trees again on every pass."""
        return classification.RandomForestClassifier(
            numTrees=self.tree_count,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            weightCol=WEIGHT,
            seed=seed,
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with an L2 penalty."""

    penalty: float = 0.01
    max_iterations: int = 200
    tolerance: float = 1e-4
    row_cost: ClassVar[int] = 1

    def estimator(self, num_features: int, seed: int):
        """Build the estimator."""
        return classification.LogisticRegression(
            regParam=self.penalty,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol=WEIGHT,
        )


@dataclass(frozen=True)
class NeuralNet:
    """A multilayer perceptron. Class weights are not supported."""

    hidden_layers: tuple[int, ...] = (96, 32)
    max_iterations: int = 350
    row_cost: ClassVar[int] = 8

    def estimator(self, num_features: int, seed: int):
        """Build the estimator with an input layer of size ``num_features``."""
        return classification.MultilayerPerceptronClassifier(
            layers=[num_features, *self.hidden_layers, 2],
            maxIter=self.max_iterations,
            seed=seed,
        )


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """Gaussian naive Bayes."""

    row_cost: ClassVar[int] = 1

    def estimator(self, num_features: int, seed: int):
        """Build the estimator."""
        return classification.NaiveBayes(modelType="gaussian", weightCol=WEIGHT)


Learner = Boosted | ExtraTrees | Forest | Logistic | NeuralNet | GaussianNaiveBayes


@dataclass(frozen=True)
class SearchSpace:
    """Inclusive ranges of boosting hyperparameters. The learning rate, and any range that spans more than two orders of
    magnitude, is searched on a log scale."""

    tree_count: tuple[int, int] = (180, 420)
    max_depth: tuple[int, int] = (3, 6)
    learning_rate: tuple[float, float] = (0.02, 0.12)
    subsample: tuple[float, float] = (0.75, 1.0)
    column_share: tuple[float, float] = (0.7, 1.0)
    min_child_weight: tuple[int, int] = (1, 5)
    min_gain: tuple[float, float] = (0.0, 0.0)
    l1: tuple[float, float] = (0.0, 0.5)
    l2: tuple[float, float] = (0.5, 3.0)

    def propose(self, num_trials: int, seed: int) -> list[Boosted]:
        """Draw a Latin hypercube sample: split each range into ``num_trials`` strata and sample each stratum once.

        Candidates don't depend on earlier results, so all trials can run concurrently.
        """
        rng = random.Random(seed)

        def sample_strata(low: float, high: float) -> list[float]:
            return [
                low + (high - low) * (i + rng.random()) / num_trials
                for i in rng.sample(range(num_trials), num_trials)
            ]

        def sample_param(name: str, low: float, high: float) -> list:
            if name in _INTEGER_PARAMS:
                return [math.floor(value) for value in sample_strata(low, high + 1)]
            if name == "learning_rate" or 0 < 100 * low < high:
                return [
                    math.exp(value)
                    for value in sample_strata(math.log(low), math.log(high))
                ]
            return sample_strata(low, high)

        samples = {
            name: sample_param(name, *bounds) for name, bounds in asdict(self).items()
        }
        return [
            Boosted(**dict(zip(samples, param_values)))
            for param_values in zip(*samples.values())
        ]


ROUTINE_SEARCH = SearchSpace()
WIDE_SEARCH = SearchSpace(
    tree_count=(100, 800),
    max_depth=(3, 10),
    learning_rate=(0.01, 0.3),
    subsample=(0.6, 1.0),
    column_share=(0.6, 1.0),
    min_child_weight=(1, 10),
    min_gain=(0.0, 5.0),
    l1=(1e-8, 10.0),
    l2=(1e-8, 10.0),
)
