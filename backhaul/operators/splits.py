"""Deterministic train, validation and test splits.

Each order gets a uniform random value derived from its id and the seed. An exact stratified split only needs
each class's cutoff values at the split boundaries. Those are order statistics, and the assignment itself is a
plain expression that requires no sort, shuffle or join.
"""

from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from backhaul.functions.draws import uniform
from backhaul.functions.sql import case_when, literal, recode, with_sql_columns
from backhaul.operators.quantiles import order_statistics
from backhaul.roles import DEFAULT_SEED, LABEL, SPLIT

# Split schemes, mapping each split name to its relative weight.
SPLIT_80_20 = {"train": 80, "test": 20}
SPLIT_64_16_20 = {"train": 64, "validation": 16, "test": 20}
SPLIT_70_15_15 = {"train": 70, "validation": 15, "test": 15}
SPLIT_60_20_20 = {"train": 60, "validation": 20, "test": 20}

FOLDS = tuple(f"fold_{i}" for i in range(5))
FIVE_FOLDS = dict.fromkeys(FOLDS, 20)
FIVE_FOLDS_AND_TEST = dict.fromkeys(FOLDS, 16) | {"test": 20}


def stratified_parts(
    orders: DataFrame, schemes: Mapping[str, Mapping], seed: int = DEFAULT_SEED
) -> dict[str, str]:
    """Build a split assignment expression for each scheme. Split sizes are accurate to one row per class.

    The expressions depend only on ``order_id`` and the label, so they apply to any table of the same orders.
    """
    random_expr = uniform("order_id", "split", seed)
    shares = {name: _cumulative_shares(weights) for name, weights in schemes.items()}

    def cutoff_rank(share: Fraction, size: int) -> int:
        return int(share * size + Fraction(1, 2))

    def boundary_ranks(size: int) -> set[int]:
        return {
            cutoff_rank(share, size)
            for splits in shares.values()
            for share in splits.values()
        } - {size}

    class_stats = order_statistics(
        orders,
        [f"IF({LABEL} = {label}, {random_expr}, NULL)" for label in (0, 1)],
        boundary_ranks,
    )

    def is_below_cutoff(share: Fraction) -> str:
        cutoffs = {
            label: values.get(cutoff_rank(share, size), 1.0)
            for label, (size, values) in enumerate(class_stats)
        }
        return f"{random_expr} < {recode(LABEL, cutoffs)}"

    return {
        name: case_when(
            {split: is_below_cutoff(share) for split, share in splits.items()}
        )
        for name, splits in shares.items()
    }


def with_stratified_split(
    orders: DataFrame, weights: Mapping, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``dataset_split``, a random split with the given weights, stratified by label."""
    return with_sql_columns(orders, stratified_parts(orders, {SPLIT: weights}, seed))


def split_by_id(train_share: float = 0.8) -> str:
    """Build a train/test expression from the order id alone, so assignments stay stable as the table grows."""
    return (
        f"IF({uniform('order_id', 'fixed split', 0)} < {train_share}, 'train', 'test')"
    )


def part(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(f"{SPLIT} = {literal(split)}")


def exclude_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in all splits except the given one."""
    return df.filter(f"{SPLIT} != {literal(split)}")


def _cumulative_shares(weights: Mapping) -> dict:
    total = sum(weights.values())
    return {
        split: Fraction(cumsum) / Fraction(total)
        for split, cumsum in zip(weights, accumulate(weights.values()))
    }
