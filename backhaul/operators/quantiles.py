"""Exact order statistics and quantiles, without sorting the table or shuffling the values.

Spark's ``percentile`` collects every distinct value of a column in one task. Here each pass over the data builds a
histogram that locates the bucket containing each target rank; the next pass subdivides only those buckets. Only
bucket counts are shuffled, and a trillion values take four or five passes.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from backhaul.functions.sql import literal, aliased_columns, stack_expr

# The value range is unknown on the first pass, so its buckets are logarithmic: about 150 per power of ten.
_BUCKETS_PER_E_FOLD = 64
_PARTS_PER_BUCKET = 2048
# With at least this many columns, sorting each batch is faster than exploding to one row per value.
_WIDE_TABLE_THRESHOLD = 8


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values from ``low`` to ``high``, whose ranks start at ``first``."""

    first: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bucket's bounds don't determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.first + self.size - 1 else None


class OrderStatistics(NamedTuple):
    """The number of non-null values, and the values at selected ranks in ascending order."""

    size: int
    values: dict[int, float]


class QuantileSummary(NamedTuple):
    """The number of non-null values and their quantiles, which are None if there are no values."""

    size: int
    quantiles: list[float | None]


def order_statistics(
    df: DataFrame, values: Sequence[str], get_ranks: Callable[[int], Iterable[int]]
) -> list[OrderStatistics]:
    """Return each numeric expression's values at the zero-based ranks that ``get_ranks`` gives for its non-null count.

    NaN is treated as null. ``df`` is scanned once per pass, so checkpoint it if it is expensive to compute.
    """
    if not values:
        return []
    numeric_df = df.selectExpr(
        *(
            f"nanvl(double({value}), NULL) AS v{col_index}"
            for col_index, value in enumerate(values)
        )
    )
    is_wide = len(values) >= _WIDE_TABLE_THRESHOLD
    col_indexes = range(len(values))
    first_pass = (
        _summarize_batch_runs(numeric_df, dict.fromkeys(col_indexes, ()))
        if is_wide
        else _to_singleton_runs(_bucket_by_magnitude(numeric_df))
    )
    buckets = _count_buckets(first_pass, col_indexes)
    results = [
        OrderStatistics(sum(bucket.size for bucket in buckets[col_index]), {})
        for col_index in buckets
    ]
    pending_ranks = {
        (col_index, rank)
        for col_index, stats in enumerate(results)
        if stats.size
        for rank in get_ranks(stats.size)
    }
    while True:
        buckets_to_split = {}
        for col_index, rank in sorted(pending_ranks):
            bucket = buckets[col_index][
                bisect_right(buckets[col_index], rank, key=lambda b: b.first) - 1
            ]
            if (value := bucket.value_at(rank)) is None:
                buckets_to_split.setdefault(col_index, set()).add(bucket)
            else:
                results[col_index].values[rank] = value
                pending_ranks.remove((col_index, rank))
        if not buckets_to_split:
            return results
        next_pass = (
            _summarize_batch_runs(numeric_df, buckets_to_split)
            if is_wide
            else _to_singleton_runs(_assign_sub_buckets(numeric_df, buckets_to_split))
        )
        buckets = _count_buckets(next_pass, buckets_to_split)


def _bucket_by_magnitude(numeric_df: DataFrame) -> DataFrame:
    """Explode to one row per value with its logarithmic bucket. The offset preserves the sign of the smallest doubles."""
    values = numeric_df.selectExpr("posexplode(array(*)) AS (place, value)")
    bucket_expr = (
        f"floor(signum(value) * (1000 + ln(abs(value))) * {_BUCKETS_PER_E_FOLD})"
    )
    return values.selectExpr("*", "0L AS first", f"{bucket_expr} AS part")


def _assign_sub_buckets(
    numeric_df: DataFrame, buckets_to_split: Mapping[int, Iterable[_Bucket]]
) -> DataFrame:
    """Unpivot the columns in ``buckets_to_split`` and assign a sub-bucket to each value that falls in those buckets."""
    exprs_by_column = {
        col_index: (f"v{col_index}", *_bucket_lookup_exprs(f"v{col_index}", buckets))
        for col_index, buckets in buckets_to_split.items()
    }
    return numeric_df.selectExpr(
        stack_expr(exprs_by_column, "place", "value", "first", "part")
    )


def _bucket_lookup_exprs(value: str, buckets: Iterable[_Bucket]) -> tuple[str, str]:
    """Build expressions for the first rank of the bucket containing ``value`` and for the value's sub-bucket index."""
    first_rank_cases, sub_bucket_cases = [], []
    for first_rank, _, low, high in sorted(buckets):
        when_clause = f"WHEN {value} >= {literal(low)} AND {value} <= {literal(high)}"
        first_rank_cases.append(f"{when_clause} THEN {first_rank}L")
        sub_bucket_cases.append(
            f"{when_clause} THEN floor(({value} - {literal(low)}) / {literal(high - low)} * {_PARTS_PER_BUCKET})"
        )
    return (
        f"CASE {' '.join(first_rank_cases)} END",
        f"CASE {' '.join(sub_bucket_cases)} END",
    )


def _to_singleton_runs(bucketed_df: DataFrame) -> DataFrame:
    """Convert bucketed values to runs of length one, matching the output schema of ``_summarize_batch_runs``."""
    non_null_df = bucketed_df.filter("value IS NOT NULL AND first IS NOT NULL")
    return non_null_df.selectExpr(
        "place", "first", "part", "value AS low", "value AS high", "1L AS size"
    )


def _summarize_batch_runs(
    numeric_df: DataFrame, buckets_to_split: Mapping[int, Iterable[_Bucket]]
) -> DataFrame:
    """Compute the ``low``, ``high`` and ``size`` of each batch's sorted run in each sub-bucket of the given buckets.

    A column with no buckets is bucketed over its full range, by the sign and leading bits of its doubles.
    """
    ranges_by_column = {
        col_index: [(bucket.first, bucket.low, bucket.high) for bucket in buckets]
        for col_index, buckets in buckets_to_split.items()
    }

    def split_buckets(
        sorted_values: np.ndarray, ranges: list[tuple]
    ) -> Iterator[tuple]:
        if not ranges:
            yield 0, sorted_values, sorted_values.view(np.int64) >> 46
        for first_rank, low, high in ranges:
            bucket_values = sorted_values[
                sorted_values.searchsorted(low) : sorted_values.searchsorted(
                    high, "right"
                )
            ]
            yield first_rank, bucket_values, (
                (bucket_values - low) / (high - low) * _PARTS_PER_BUCKET
            ).astype(np.int64)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            matrix = (
                batch["cells"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(ranges_by_column))
            )
            for (col_index, ranges), column in zip(
                ranges_by_column.items(), np.ascontiguousarray(matrix.T)
            ):
                for first_rank, bucket_values, sub_buckets in split_buckets(
                    np.sort(column[~np.isnan(column)]) + 0.0, ranges
                ):
                    starts = np.flatnonzero(
                        np.diff(sub_buckets, prepend=sub_buckets[:1] - 1)
                    )
                    sizes = np.diff(starts, append=len(bucket_values))
                    keys = (
                        np.full(len(starts), col_index),
                        np.full(len(starts), first_rank),
                        sub_buckets[starts],
                    )
                    runs.append(
                        (
                            *keys,
                            bucket_values[starts],
                            bucket_values[starts + sizes - 1],
                            sizes,
                        )
                    )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*runs))), names=schema.split()[::2]
            )

    schema = "place long, first long, part long, low double, high double, size long"
    # A single array column converts to Arrow much faster than many separate columns.
    packed_df = numeric_df.selectExpr(
        f"array({', '.join(f'v{col_index}' for col_index in ranges_by_column)}) AS cells"
    )
    return packed_df.mapInArrow(find_runs, schema)


def _count_buckets(runs: DataFrame, places: Iterable[int]) -> dict[int, list[_Bucket]]:
    """Aggregate ``runs`` into non-empty buckets, in ascending order, for each column index in ``places``."""
    bucket_stats = runs.groupBy("place", "first", "part").agg(
        *aliased_columns({"low": "min(low)", "high": "max(high)", "size": "sum(size)"})
    )
    buckets = {col_index: [] for col_index in places}
    next_ranks = {}
    for col_index, first_rank, low, high, size in sorted(
        bucket_stats.drop("part").collect()
    ):
        rank = next_ranks.get((col_index, first_rank), first_rank)
        buckets[col_index].append(_Bucket(rank, size, low, high))
        next_ranks[col_index, first_rank] = rank + size
    return buckets


def quantile_summaries(
    df: DataFrame, values: Iterable[str], probabilities: Sequence[float]
) -> dict[str, QuantileSummary]:
    """Return the non-null count and linearly interpolated quantiles at ``probabilities`` per column or expression."""

    def get_fractional_ranks(size: int) -> list[Fraction]:
        return [
            Fraction(str(probability)) * (size - 1) for probability in probabilities
        ]

    def get_bounding_ranks(size: int) -> set[int]:
        return {
            round_fn(rank)
            for rank in get_fractional_ranks(size)
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(stats: OrderStatistics, rank: Fraction) -> float | None:
        if not stats.size:
            return None
        lower = stats.values[math.floor(rank)]
        upper = stats.values[math.ceil(rank)]
        return lower if lower == upper else lower + (upper - lower) * float(rank % 1)

    values = list(values)
    return {
        value: QuantileSummary(
            stats.size,
            [interpolate(stats, rank) for rank in get_fractional_ranks(stats.size)],
        )
        for value, stats in zip(
            values, order_statistics(df, values, get_bounding_ranks)
        )
    }


def exact_quantiles(
    df: DataFrame, columns: Iterable[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the exact quantiles of each column at ``probabilities``."""
    return {
        name: summary.quantiles
        for name, summary in quantile_summaries(df, columns, probabilities).items()
    }


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return the exact quantile of ``column`` at ``probability``."""
    return exact_quantiles(df, [column], [probability])[column][0]


def exact_medians(df: DataFrame, columns: Iterable[str]) -> dict[str, float]:
    """Return the exact median of each column, or 0 if it has no non-null values."""
    return {
        name: 0.0 if median is None else median
        for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }
