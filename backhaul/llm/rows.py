"""Skew-tolerant helpers for identifying, counting and ordering rows using only DataFrame functions.

Operators that only determine row placement work on a narrow projection (``roster``) and join the full rows back once
at the end (``attach``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.operators.joins import salted_lookup
from backhaul.runtime import SMALL_BATCHES, checkpoint, defaulting, parallelism

_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **SMALL_BATCHES,
}
_NUMBERS_PER_ROW = 10_000
# Use more ranges than tasks so that hash partitioning distributes them evenly.
_RANGES_PER_TASK = 8


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Run ``checkpoint`` with small Arrow batches and let Spark clean up the shuffle files it no longer needs.

    Existing session values for either setting take precedence, and the session configuration is restored afterwards.
    """
    with defaulting(df.sparkSession, _CHECKPOINT_SETTINGS):
        return checkpoint(df)


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 in hexadecimal, for use as a join or grouping key."""
    return F.substring(F.sha2(text, 256), 1, 32)


def group_key(*values: Column | str) -> Column:
    """Build a non-null composite string key that is unique for each combination of values, including nulls."""
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return F.to_json(F.array(*[column.cast("string") for column in columns]))


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and keys, so task retries reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(1 << 53)


def repeat_rows(df: DataFrame, count: str, name: str) -> DataFrame:
    """Repeat each row ``count`` times with a zero-based index column ``name``. Large counts are split across tasks."""
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.col(count) - 1, F.lit(_NUMBERS_PER_ROW).cast("long")
    )
    chunks = df.filter(F.col(count) > 0).withColumn(name, F.explode(chunk_starts))
    indices = F.sequence(
        name, F.least(F.col(name) + _NUMBERS_PER_ROW, F.col(count)) - 1
    )
    return chunks.repartition(parallelism(df.sparkSession), *chunks.columns).withColumn(
        name, F.explode(indices)
    )


def _row_key() -> Column:
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return digest(
        F.to_json(
            F.struct("*"),
            {
                "timestampFormat": f"{timestamp_format}XXX",
                "timestampNTZFormat": timestamp_format,
            },
        )
    )


def roster(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Project each row to a content hash (``row_key``), a ``copy`` index among identical rows, and ``extra_cols``."""
    projected = df.select(
        _row_key().alias("row_key"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )
    return checkpoint_and_release_shuffle(
        repeat_rows(
            projected.groupBy(*projected.columns).count(), "count", "copy"
        ).drop("count")
    )


def attach(plan: DataFrame, df: DataFrame, *columns: str) -> DataFrame:
    """Join ``plan`` to the full rows of ``df`` on ``row_key``. The plan's ``columns`` replace any with the same name.

    The ``columns`` must distinguish repeated uses of a row, because they salt the join for hot keys.
    """
    contents = df.select(
        _row_key().alias("row_key"), F.struct("*").alias("content")
    ).dropDuplicates(["row_key"])
    joined = salted_lookup(
        plan.select("row_key", *columns),
        contents,
        "row_key",
        salt_from=", ".join(columns),
    )
    passthrough_cols = [name for name in df.columns if name.lower() not in columns]
    return joined.select(
        *[F.col("content")[name].alias(name) for name in passthrough_cols], *columns
    )


def with_cumulative_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    tiebreak_cols: Sequence[str],
    length: Column,
) -> DataFrame:
    """Compute cumulative offsets within each group, ordered by ``sort_key``, which is uniform over [0, 1].

    Adds ``offset``, the total ``length`` of all preceding rows, and ``extent``, the group's total. The unit interval is
    split into ranges and only the per-range totals are combined in one task, so groups can be any size. ``df`` is read
    twice, and ``group_cols`` must not contain nulls.
    """
    n_ranges = _RANGES_PER_TASK * parallelism(df.sparkSession)
    bucketed = df.withColumns(
        {
            "_fraction": sort_key,
            "_range": F.floor(sort_key * n_ranges),
            "_length": length,
        }
    )

    def sum_preceding_lengths(
        partition_cols: Sequence[str], *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_length").over(window) - F.col("_length")

    range_totals = bucketed.groupBy(*group_cols, "_range").agg(
        F.sum("_length").alias("_length")
    )
    group_total = F.sum("_length").over(Window.partitionBy(*group_cols))
    range_offsets = range_totals.select(
        *group_cols,
        "_range",
        sum_preceding_lengths(group_cols, "_range").alias("offset"),
        group_total.alias("extent"),
    )
    offset = F.col("offset") + sum_preceding_lengths(
        [*group_cols, "_range"], "_fraction", *tiebreak_cols
    )
    return (
        bucketed.join(range_offsets, [*group_cols, "_range"])
        .withColumn("offset", offset)
        .drop("_fraction", "_range", "_length")
    )
