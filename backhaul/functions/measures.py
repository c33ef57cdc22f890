"""Classification metrics, costs, ratings and threshold policies over the columns ``tp``, ``fp``, ``fn`` and ``tn``."""

from collections.abc import Mapping
from dataclasses import dataclass

from backhaul.functions.numbers import decimal_ratio, ratio_or_zero
from backhaul.functions.sql import case_when

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")

_METRIC_FRACTIONS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
METRICS = {
    name: ratio_or_zero(*fraction) for name, fraction in _METRIC_FRACTIONS.items()
}


@dataclass(frozen=True)
class MisclassificationCosts:
    """The business cost of a false negative (missed return) and of a false positive (false alarm)."""

    miss: int
    false_alarm: int

    @property
    def total(self) -> str:
        """SQL expression for the total cost of a confusion matrix."""
        return f"({self.miss} * fn + {self.false_alarm} * fp)"


STANDARD_COSTS = MisclassificationCosts(miss=150, false_alarm=50)
DEPLOYMENT_COSTS = MisclassificationCosts(miss=500, false_alarm=50)

PERFORMANCE_SCORE = "0.45D * accuracy + 0.30D * f1 + 0.20D * recall - cost / 500000D"

# Letter ratings, best first. A model gets the first rating whose condition it satisfies.
RELEASE_RATINGS = {
    "A": "accuracy >= 0.80 AND f1 >= 0.60 AND recall >= 0.60 AND cost <= 20000",
    "B+": "accuracy >= 0.68 AND f1 >= 0.52 AND recall >= 0.60 AND cost <= 28000",
    "B": "accuracy >= 0.65 AND f1 >= 0.48 AND recall >= 0.55",
    "C": "accuracy >= 0.60 AND f1 >= 0.42",
    "D": "true",
}
FINAL_RATINGS = RELEASE_RATINGS | {
    "B+": "accuracy >= 0.68 AND f1 >= 0.50 AND recall >= 0.60 AND cost <= 30000"
}
BENCHMARK_RATINGS = {
    "A": "accuracy >= 0.80 AND f1 >= 0.60 AND recall >= 0.60",
    "B": "accuracy >= 0.70 AND f1 >= 0.50 AND recall >= 0.50",
    "C": "accuracy >= 0.65 AND f1 >= 0.40",
    "D": "accuracy >= 0.60",
    "E": "true",
}
ACCURACY_RATINGS = {
    "A": "accuracy >= 0.75",
    "B": "accuracy >= 0.70",
    "C": "accuracy >= 0.65",
    "D": "accuracy >= 0.60",
    "E": "true",
}
COST_RATINGS = {
    "A+": "accuracy >= 0.90 AND cost <= 15000",
    **ACCURACY_RATINGS,
    "A": "accuracy >= 0.80 AND cost <= 20000",
}


def rating(scale: Mapping[str, str]) -> str:
    """Map a row's metrics to the first matching letter rating in ``scale``."""
    return case_when(scale)


def outcome(threshold: str, label: str = "y_true") -> str:
    """Classify a row as TP, FN, FP or TN by thresholding its ``probability``; null if the label is null."""
    predicted_positive = f"probability >= {threshold}"
    return case_when(
        {
            "TP_return_correct": f"{label} = 1 AND {predicted_positive}",
            "FN_missed_return": f"{label} = 1",
            "FP_false_alarm": f"{label} = 0 AND {predicted_positive}",
            "TN_normal_correct": f"{label} = 0",
        }
    )


@dataclass(frozen=True)
class ThresholdPolicy:
    """A policy for selecting a decision threshold, in percent.

    Maximizes the ``merits`` objectives in lexicographic order and breaks ties by the lowest threshold.
    """

    merits: tuple[str, ...]
    lowest: int = 1
    highest: int = 99

    @property
    def considers(self) -> str:
        """SQL predicate that checks whether ``threshold_pct`` is in the policy's range."""
        return f"threshold_pct BETWEEN {self.lowest} AND {self.highest}"


# Objectives use decimals so that equal fractions tie. Weighted scores are rounded to drop per-term rounding error.
_ACCURACY, _RECALL, _F1 = (
    decimal_ratio(*_METRIC_FRACTIONS[name]) for name in ("accuracy", "recall", "f1")
)
_COST_SAVINGS = decimal_ratio(f"greatest(0, 50000 - {STANDARD_COSTS.total})", "50000")


def weighted_score(
    accuracy: float, f1: float, recall: float = 0, thrift: float = 0
) -> str:
    """Return a weighted sum of metrics. ``thrift`` weights cost savings, the unspent fraction of a 50,000 budget."""
    return f"round({accuracy} * {_ACCURACY} + {f1} * {_F1} + {recall} * {_RECALL} + {thrift} * {_COST_SAVINGS}, 20)"


def target_accuracy_policy(target: float) -> ThresholdPolicy:
    """Return a policy that selects the threshold whose accuracy is closest to ``target``."""
    return ThresholdPolicy((f"-abs({_ACCURACY} - {target})",))


FIXED_HALF = ThresholdPolicy((), lowest=50, highest=50)
LOWEST_COST = ThresholdPolicy((f"-{STANDARD_COSTS.total}",))
BEST_F1 = ThresholdPolicy((_F1,))
HIGHEST_ACCURACY = ThresholdPolicy((_ACCURACY,))
BALANCED = ThresholdPolicy(
    (weighted_score(accuracy=0.40, f1=0.25, recall=0.15, thrift=0.10),)
)
ACCURACY_FIRST = ThresholdPolicy((_ACCURACY, _F1, _RECALL), lowest=20, highest=81)
RECALL_FLOOR = ThresholdPolicy(
    (
        f"least({_RECALL}, 0.40)",
        f"IF({_RECALL} >= 0.40, {weighted_score(accuracy=1, f1=0.05)}, 0)",
    ),
    lowest=20,
    highest=85,
)
