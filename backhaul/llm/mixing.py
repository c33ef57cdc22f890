"""Mix data sources to target weights using a multivariate hypergeometric splitting tree.

1. Convert the weights to target word counts, capping the number of epochs per source.
2. Concatenate each source's documents, reshuffled every epoch, and split the sequence up to the target into an exact
   quota of equal-sized blocks. Each document is assigned to the block that contains its midpoint.
3. Build a binary tree over the output shards and split the quota vector at each node by sampling without replacement.
   This gives shards the same source distribution as a global shuffle of all blocks, while processing only counts.
4. Assign each shard a disjoint range of each source's permuted blocks, then shuffle the documents within the shard.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.llm.batches import sanitize_text
from backhaul.llm.hypergeometric import multivariate_hypergeometric
from backhaul.llm.rows import (
    attach,
    repeat_rows,
    group_key,
    with_cumulative_offsets,
    roster,
    checkpoint_and_release_shuffle,
    uniform,
)
from backhaul.llm.words import WORD_PATTERN
from backhaul.operators.joins import lookup
from backhaul.operators.running import RunningTotal, running_totals, with_row_number
from backhaul.runtime import parallelism

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
_STRIDE = 2**61 - 1
_MIN_SHARDS = 8
_SHARD_WORDS = 8_000_000
_LEVELS_PER_STAGE = 6


@dataclass(frozen=True)
class Mix:
    """A mixing plan for ``docs``: document metadata (``roster``), targets (``sources``) and samples (``picks``)."""

    docs: DataFrame
    roster: DataFrame
    sources: DataFrame
    picks: DataFrame
    shards: int

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with one row each time a document is sampled and one shuffled partition per shard.

        Adds or overwrites the ``epoch``, ``shard`` and ``shuffle_key`` columns. All other columns are preserved.
        """
        mixed = attach(self.picks, self.docs, "epoch", "shard", "shuffle_key")
        return mixed.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shard", "shuffle_key"
        )

    def usage(self) -> DataFrame:
        """Return sampling statistics per document: ``doc_id``, ``size``, its source's ``source_size`` and ``target``,
        the number of words sampled (``taken``), and the ``shards`` of its samples in ascending order.
        """
        doc_shards = self.picks.groupBy("row_key", "copy").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        targets = self.sources.select("source_key", "source_size", "target")
        with_targets = lookup(
            self.roster,
            targets,
            "source_key",
            salt_from="row_key, copy",
            counts=self.sources,
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        sampled_words = F.col("size") * F.size(shards)
        joined = with_targets.join(doc_shards, ["row_key", "copy"], "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            shards.alias("shards"),
        )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = checkpoint_and_release_shuffle(
        docs.select("source", F.col("source").isNull().alias("unnamed")).distinct()
    )
    numbered = with_row_number(sources, ["unnamed", "source"], "place")
    weight = F.lit([float(value) for value in pattern])[
        ((F.col("place") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 4_096,
    shards: int | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget`` times the word count of ``docs``, allocated by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources by weight. Documents are never split, so a source can miss its target by up to half a document.
    ``shards`` defaults to one per eight million words, with a minimum of eight. The result is deterministic
    regardless of partitioning. Each tree node holds one count per source; nothing else is collected.

    A null source is treated as a separate source. Sources without a positive weight and documents without words
    (null or empty text) are never sampled. Duplicate rows count as separate documents, a null ``doc_id`` is
    preserved, and empty input produces an empty mix. Ties in the shuffle order are broken by document digest.
    """
    word_count = F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN)).cast("long")
    rows = roster(
        docs, doc_id=F.col("doc_id"), source_key=group_key("source"), size=word_count
    )
    targets = _compute_source_targets(rows, weights, budget, max_epochs)
    sources = checkpoint_and_release_shuffle(
        targets.withColumn("quota", F.ceil(F.col("target") / block_words))
    )
    total_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    shards = shards or max(
        _MIN_SHARDS, math.ceil(total_blocks * block_words / _SHARD_WORDS)
    )

    # Force a sort-merge join: the optimizer estimates size from the few pre-explode rows and would broadcast all blocks.
    block_shards = _assign_blocks_to_shards(
        split_quotas(sources, shards, seed), seed
    ).hint("merge")
    samples = _assign_docs_to_blocks(rows, sources, seed).join(
        block_shards, ["source_key", "block"]
    )
    shuffle_key = F.xxhash64(F.lit(seed), "shard", "row_key", "copy", "epoch").alias(
        "shuffle_key"
    )
    return Mix(
        docs,
        rows,
        sources,
        checkpoint_and_release_shuffle(
            samples.select("row_key", "copy", "epoch", "shard", shuffle_key)
        ),
        shards,
    )


def _compute_source_targets(
    rows: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's document ``count``, ``source_size`` and ``target`` word count.

    Uses water-filling: after redistribution, all uncapped sources get the same number of words per unit of weight.
    Sources saturate in order of capacity per weight, so the fill level is the maximum over k of the level obtained
    by treating the first k sources as saturated.
    """
    sizes = rows.groupBy("source_key").agg(
        F.count("*").alias("count"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(group_key("source").alias("source_key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = sizes.join(source_weights, "source_key", "left").withColumns(
        {
            "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
            "room": F.col("source_size") * max_epochs,
        }
    )
    sources = checkpoint_and_release_shuffle(sources)
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    weighted = sources.filter("weight > 0").withColumn(
        "fills_at", F.col("room") / F.col("weight")
    )
    cumulative = running_totals(
        weighted,
        ["fills_at", "source_key"],
        [RunningTotal("used", "room"), RunningTotal("served", "weight")],
    )
    candidate_levels = F.try_divide(
        budget * total_words - F.zeroifnull("used"),
        total_weight - F.zeroifnull("served"),
    )
    fill_level = cumulative.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least("room", fill_level * F.col("weight"))
    return sources.select("source_key", "count", "source_size", target.alias("target"))


def split_quotas(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each ``source_key``'s ``quota`` across shards, returning ``shard``, ``source_key`` and ``blocks``.

    Every quota is met exactly, and shard totals differ by at most one block.
    """
    quotas = F.sort_array(
        F.collect_list(F.struct("source_key", F.col("quota").alias("blocks")))
    )
    root = (
        sources.filter("quota > 0")
        .agg(quotas.alias("shares"), F.sum("quota").alias("total"))
        .filter("total > 0")
    )
    nodes = root.select(
        "total", F.lit(0).alias("low"), F.lit(shards).alias("high"), "shares"
    )
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, shards, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(parallelism(sources.sparkSession), "low")
    return checkpoint_and_release_shuffle(
        nodes.select(F.col("low").alias("shard"), F.inline("shares"))
    )


def _split_nodes(nodes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Expand one tree level, splitting the ``shares`` of each shard range [``low``, ``high``) between two children."""

    def build_child(low_col: str, high_col: str, counts: Column) -> Column:
        shares = F.zip_with(
            "shares", counts, lambda share, count: share.withField("blocks", count)
        )
        nonzero_shares = F.filter(shares, lambda share: share["blocks"] > 0)
        return F.struct(
            F.col(low_col).alias("low"),
            F.col(high_col).alias("high"),
            nonzero_shares.alias("shares"),
        )

    counts = F.col("shares.blocks")
    left_capacity = F.expr(f"total * middle div {shards} - total * low div {shards}")
    with_midpoint = nodes.withColumn("middle", F.expr("int((low + high) div 2)"))
    sampled = with_midpoint.withColumn(
        "drawn", multivariate_hypergeometric(counts, left_capacity, seed, "low", "high")
    )
    right_counts = F.zip_with(
        counts, "drawn", lambda count, left_count: count - left_count
    )
    children = F.array(
        build_child("low", "middle", F.col("drawn")),
        build_child("middle", "high", right_counts),
    )
    return sampled.select("total", F.inline(children)).filter("size(shares) > 0")


def _assign_blocks_to_shards(shard_quotas: DataFrame, seed: int) -> DataFrame:
    """Map each ``block`` to a ``shard``. Shards get consecutive ranges of a seeded permutation of a source's blocks."""
    source_window = Window.partitionBy("source_key")
    range_start = F.sum("blocks").over(source_window.orderBy("shard")) - F.col("blocks")
    ranges = shard_quotas.withColumns(
        {"first": range_start, "quota": F.sum("blocks").over(source_window)}
    )
    permutation_sql = f"pmod(CAST(first + draw AS decimal(18)) * {_STRIDE} + xxhash64({seed}, source_key), quota)"
    return repeat_rows(ranges, "blocks", "draw").selectExpr(
        "source_key", f"bigint({permutation_sql}) AS block", "shard"
    )


def _assign_docs_to_blocks(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return one row each time a document is sampled, with its ``epoch`` and ``block``."""
    with_targets = lookup(
        rows.filter("size > 0"),
        sources,
        "source_key",
        salt_from="row_key, copy",
        counts=sources,
    )
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    doc_epochs = checkpoint_and_release_shuffle(
        with_targets.filter("quota > 0").withColumn("epoch", F.explode(epochs))
    )
    sort_key = uniform(seed, "row_key", "copy", "epoch")
    with_offsets = with_cumulative_offsets(
        doc_epochs,
        ["source_key", "epoch"],
        sort_key,
        ["row_key", "copy"],
        F.col("size"),
    )
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("offset") + F.col("size") / 2
    )
    return with_offsets.withColumn(
        "block", F.floor(midpoint / F.col("target") * F.col("quota"))
    ).filter("block < quota")
