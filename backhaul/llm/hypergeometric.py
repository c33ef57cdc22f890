"""Column expressions for seeded sampling without replacement."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.llm.rows import uniform

# Tail cutoff in multiples of (standard deviation + 1). Outcomes beyond it are too rare to sample at double precision.
_TAIL_STDDEVS = 10


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark doesn't eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def hypergeometric(
    n_good: Column, n_bad: Column, draws: Column, quantile: Column
) -> Column:
    """Return the hypergeometric inverse CDF at ``quantile``: successes in ``draws`` from ``n_good`` + ``n_bad`` items.

    Scans the outcomes twice using the ratio of consecutive probabilities: once to compute the total mass and once to
    locate the quantile.
    """
    population = F.greatest((n_good + n_bad).cast("double"), F.lit(1.0))
    mean = draws * (n_good / population)
    max_deviation = _TAIL_STDDEVS * (
        F.sqrt(mean * (n_bad / population) * (population - draws) / population) + 1
    )
    min_outcome = F.greatest(F.lit(0), draws - n_bad, F.floor(mean - max_deviation))
    outcomes = F.sequence(
        min_outcome, F.least(n_good, draws, F.ceil(mean + max_deviation))
    )

    def scan_cdf(target_mass: Column) -> Column:
        def step(state: Column, successes: Column) -> Column:
            mass = state["mass"] + state["weight"]
            ratio = (
                (n_good - successes)
                / (successes + 1)
                * (draws - successes)
                / (n_bad - draws + successes + 1)
            )
            outcome = F.when(state["mass"] <= target_mass, successes).otherwise(
                state["outcome"]
            )
            return F.struct(
                (state["weight"] * ratio).alias("weight"),
                mass.alias("mass"),
                outcome.alias("outcome"),
            )

        initial_state = F.struct(
            F.lit(1.0).alias("weight"),
            F.lit(0.0).alias("mass"),
            min_outcome.alias("outcome"),
        )
        return F.aggregate(outcomes, initial_state, step)

    return _let(
        quantile * scan_cdf(F.lit(0.0))["mass"],
        lambda target_mass: scan_cdf(target_mass)["outcome"],
    )


def multivariate_hypergeometric(
    counts: Column, draws: Column, seed: int, *keys: Column | str
) -> Column:
    """Sample ``draws`` items from categories of sizes ``counts`` and return the number drawn from each category.

    Repeatedly bisects the categories, using a univariate hypergeometric sample to split the draws between the halves.
    """

    def make_segment(
        offset: Column, segment_counts: Column, segment_draws: Column
    ) -> Column:
        return F.struct(
            offset.alias("first"),
            segment_counts.alias("counts"),
            segment_draws.alias("draws"),
        )

    def split_segment(segment: Column) -> Column:
        offset = segment["first"]
        size = F.size(segment["counts"])
        segment_draws = segment["draws"]
        mid = F.shiftright(size, 1)
        left = F.slice(segment["counts"], 1, mid)
        right = F.slice(segment["counts"], mid + 1, size - mid)
        quantile = uniform(seed, *keys, offset, size)
        totals = F.array(_array_sum(left), _array_sum(right))
        left_draws = _let(
            totals,
            lambda sums: hypergeometric(sums[0], sums[1], segment_draws, quantile),
        )
        halves = _let(
            left_draws,
            lambda n: F.array(
                make_segment(offset, left, n),
                make_segment(offset + mid, right, segment_draws - n),
            ),
        )
        return F.when(size > 1, halves).otherwise(F.array(segment))

    iterations = F.array_repeat(F.lit(0), F.length(F.bin(F.size(counts))))
    initial = F.array(make_segment(F.lit(0), counts, draws.cast("long")))
    initial = initial.cast(
        "array<struct<first: int, counts: array<long>, draws: long>>"
    )
    return F.aggregate(
        iterations,
        initial,
        lambda segments, _: F.flatten(F.transform(segments, split_segment)),
    )["draws"]
