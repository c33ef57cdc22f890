"""Stratified sharding: interleave rows so each shard, and each contiguous range in it, keeps the strata proportions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.rows import (
    attach,
    group_key,
    with_cumulative_offsets,
    roster,
    checkpoint_and_release_shuffle,
    uniform,
)


def interleave_shards(
    docs: DataFrame, shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, both 0-based. Shard sizes differ by at most one.

    Rows are randomly ranked within each stratum. Rank *r* of *n* gets the fractional position (*r* + phase) / *n*,
    and rows are sorted by this fraction and split evenly. The phase is random per stratum, so that small strata don't
    cluster in the middle shard. The result depends on the seed and row contents, not on the input partitioning.
    Ties in the random ranking are broken by row digest, and ties between fractions by stratum.

    Null is treated as a separate stratum. Nulls in other columns and text length don't matter, and duplicate rows
    each get their own position. Existing ``shard`` or ``slot`` columns are replaced and all other columns are
    preserved. If the input is empty or has fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    rows = roster(docs, stratum=group_key(stratum))
    ranked = with_cumulative_offsets(
        rows,
        ["stratum"],
        uniform(seed, "row_key", "copy"),
        ["row_key", "copy"],
        F.lit(1),
    )
    fraction = (F.col("offset") + uniform(seed, "stratum")) / F.col("extent")
    fractions = checkpoint_and_release_shuffle(
        ranked.select("row_key", "stratum", fraction.alias("fraction"))
    )

    interleaved = with_cumulative_offsets(
        fractions, [], F.col("fraction"), ["stratum"], F.lit(1)
    )
    sharded = interleaved.withColumn(
        "shard", F.expr(f"int(offset * {shards} div extent)")
    )
    assignments = sharded.selectExpr(
        "row_key",
        "shard",
        f"offset - (shard * extent + {shards - 1}) div {shards} AS slot",
    )
    return attach(checkpoint_and_release_shuffle(assignments), docs, "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by ``shard``. File name order follows slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
