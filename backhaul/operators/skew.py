"""Skewed key detection and range partitioning into slices of roughly equal size."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.sql import is_in, literal, literal_list
from backhaul.runtime import parallelism

# Session config: the row count up to which a key or table isn't worth splitting across tasks.
MIN_SLICE_ROWS = "spark.backhaul.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000

_TARGET_SLICE_ROWS = 2_000_000
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 64


def min_slice_rows(spark: SparkSession) -> int:
    """Return the value of ``spark.backhaul.minSliceRows``."""
    return int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))


def slice_count(spark: SparkSession, rows: int, row_cost: int = 1) -> int:
    """Choose a slice count that keeps the cluster busy while avoiding oversized or tiny tasks.

    ``row_cost`` is the processing cost per row, relative to evaluating one window.
    """
    total_cost = rows * row_cost
    target_slices = max(parallelism(spark), math.ceil(total_cost / _TARGET_SLICE_ROWS))
    return max(
        1, min(target_slices, math.ceil(total_cost / min_slice_rows(spark)), MAX_SLICES)
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column`` that have too many rows for one task, with their row counts."""

    column: str
    counts: dict

    def __bool__(self) -> bool:
        return bool(self.counts)

    @property
    def rows(self) -> int:
        """Total row count across all hot keys."""
        return sum(self.counts.values())

    @property
    def condition(self) -> str:
        """SQL predicate that matches rows with a hot key. Never evaluates to null."""
        in_predicate = is_in(
            self.column, [key for key in self.counts if key is not None]
        )
        null_check = "IS NULL OR" if None in self.counts else "IS NOT NULL AND"
        return f"({self.column} {null_check} {in_predicate})"


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Count rows per key and collect the largest keys, up to four times the parallelism.

    A key beyond that limit has less than a quarter of an average task's rows, so it needs no skew handling.
    """
    return hot_keys_among(df.groupBy(column).count(), column)


def hot_keys_among(key_counts: DataFrame, column: str) -> HotKeys:
    """Like ``find_hot_keys``, but for a DataFrame that already has a ``count`` per key."""
    spark = key_counts.sparkSession
    candidates = key_counts.select(column, "count").filter(
        f"count > {min_slice_rows(spark)}"
    )
    top_keys = candidates.orderBy(F.desc("count"), column).limit(
        min(4 * parallelism(spark), MAX_SLICES)
    )
    return HotKeys(column, {key: count for key, count in top_keys.collect()})


@dataclass(frozen=True)
class Slices:
    """A range partitioning: the slice ``count``, lower ``boundaries`` and SQL for a row's slice ``number``."""

    count: int
    boundaries: list[dict]
    number: str

    def cut_values(self, column: str) -> list:
        """Return the distinct non-null boundary values of a sort column, in ascending order."""
        return sorted(
            {boundary[column] for boundary in self.boundaries if column in boundary}
        )


def compute_range_slices(
    df: DataFrame, order_by: Sequence[str], rows: int, row_cost: int = 1
) -> Slices:
    """Compute balanced range slices over ``order_by``, numbered from 0, for a DataFrame of about ``rows`` rows.

    Boundaries come from a sample of about ``SAMPLES_PER_SLICE`` sort keys per slice and are inlined as literals,
    so a retried task assigns each row to the same slice. A poor sample affects balance, but not correctness.
    """
    num_slices = slice_count(df.sparkSession, rows, row_cost)
    if num_slices == 1:
        return Slices(1, [], "0")
    sort_key = f"struct({', '.join(order_by)})"
    keys_df = df.selectExpr(f"{sort_key} AS position")
    sample = keys_df.sample(min(1.0, SAMPLES_PER_SLICE * num_slices / rows), seed=0)
    sorted_sample = sample.agg(F.expr("sort_array(collect_list(position)) AS sorted"))
    quantiles = f"transform(sequence(1, {num_slices - 1}), i -> get(sorted, int(bigint(i) * size(sorted) div {num_slices})))"
    (boundaries_json,) = sorted_sample.selectExpr(
        f"to_json(array_compact({quantiles}))"
    ).first()

    boundaries = f"sort_array(from_json({literal(boundaries_json)}, 'array<{keys_df.dtypes[0][1]}>'))"
    strides = [1 << power for power in reversed(range((num_slices - 1).bit_length()))]
    binary_search = (
        f"aggregate(array({literal_list(strides)}), 0, (_passed, _stride) -> "
        f"IF(get({boundaries}, _passed + _stride - 1) <= {sort_key}, _passed + _stride, _passed))"
    )
    return Slices(num_slices, json.loads(boundaries_json), binary_search)
