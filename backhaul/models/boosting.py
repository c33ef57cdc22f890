"""Gradient-boosted trees trained with aggregations: any number of models train together, one Spark job per pass.

Rows are binned once into blocks that are cached on the executors with their log-odds. In each pass, every task builds
gradient histograms from its rows for every growing tree of every model. A reducer merges the histograms of a tree and
grows it by one level. Only trees are collected to the driver, and they do not depend on how the rows are partitioned.

The trees of a model are pipelined (``Boosted.overlap``), so 520 trees take about 70 passes instead of 2,600. Each
pass recomputes all gradients, and a tree's leaf values are set in a final pass once all earlier trees are fully grown.
Blocks are an RDD because every pass reuses the same arrays and would otherwise plan a query for them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backhaul.models import trees
from backhaul.models.trees import (
    BLOCK_ROWS,
    Bins,
    Block,
    Boosted,
    BoostingConfig,
    GradientHistogram,
    Tree,
    add_sums,
    add_trees,
)
from backhaul.operators.skew import min_slice_rows
from backhaul.roles import LABEL
from backhaul.runtime import shared_folder

# Serialize this module with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(trees)

_MAX_BINS = 32
# Quantile grid for standardized features: steps per standard deviation, and the clipping limit in standard deviations.
_STEPS, _REACH = 1024, 64
# Approximate cost of processing a binned row, relative to a row in a window function.
_ROW_COST = 8
# Rows are hash-partitioned, so this leaves headroom for a larger-than-average partition to still fit in one block.
_ROWS_PER_TASK = 250_000
# Computing a row's leaf and derivatives takes about as long as aggregating this many of its columns.
_ROW_OVERHEAD = 40
_PASSES_PER_CHECKPOINT = 6
# Soft limit on trees growing at once. A task holds a histogram for each, so further models are queued.
_GROWING_TREES = 2_048
# Maximum number of tasks whose histograms one reducer merges; more are aggregated in multiple stages.
_FAN_IN = 64
# Map tasks per reducer: the target while there are idle cores, and the maximum otherwise.
_TASKS_PER_REDUCER = 2
_MOST_TASKS_PER_REDUCER = 16


@dataclass(frozen=True)
class Ensemble:
    """A fitted ensemble whose leaf values, added to ``base``, give the log-odds of a return."""

    recipe: BoostingConfig
    base: float
    trees: Sequence[Tree]

    def probability(self) -> Column:
        """Return the predicted probability for a row's ``point`` and ``slots``."""
        return predict_probabilities([self])[0]

    def split_gains(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the split count and total gain of each encoded feature."""
        bins = self.recipe.bins
        counts = np.zeros(bins.places, int)
        gains = np.zeros(bins.places)
        for tree in self.trees:
            feature_indices = bins.place[tree.cut[tree.cut > 0]]
            np.add.at(counts, feature_indices, 1)
            np.add.at(gains, feature_indices, self.recipe.gains(tree)[tree.cut > 0])
        return counts, gains

    def importances(self) -> np.ndarray:
        """Return each encoded feature's share of the total split gain."""
        _, gains = self.split_gains()
        return gains / (gains.sum() or 1.0)

    def to_document(self) -> dict:
        """Convert the ensemble to a JSON-serializable dict."""
        return {
            "edges": self.recipe.bins.edges,
            "indicators": self.recipe.bins.indicators,
            "settings": asdict(self.recipe.settings),
            "positive_weight": self.recipe.positive_weight,
            "seed": self.recipe.seed,
            "base": self.base,
            "trees": [
                {
                    name: np.array(value).tolist()
                    for name, value in tree._asdict().items()
                }
                for tree in self.trees
            ],
        }

    @classmethod
    def from_document(cls, document: dict) -> "Ensemble":
        """Deserialize an ensemble from the output of ``to_document``."""
        bins = Bins(document["edges"], document["indicators"])
        config = BoostingConfig(
            bins,
            Boosted(**document["settings"]),
            document["positive_weight"],
            document["seed"],
        )
        fitted_trees = [
            Tree(
                *(
                    np.array(tree_doc[name])
                    for name in ("cut", "left", "value", "sums")
                ),
                tree_doc["depth"],
            )
            for tree_doc in document["trees"]
        ]
        return cls(config, document["base"], fitted_trees)


def predict_probabilities(ensembles: Sequence[Ensemble]) -> Column:
    """Return an array column of each ensemble's predicted probability for a row's ``point`` and ``slots``."""
    models = [
        (ensemble.base, ensemble.trees, ensemble.recipe.bins) for ensemble in ensembles
    ]

    def predict(points: pa.Array, slots: pa.Array) -> pa.Array:
        binned = {
            bins: bins.cells(points, slots) for bins in {bins for *_, bins in models}
        }
        log_odds = np.column_stack(
            [
                add_trees(base, fitted_trees, bins, binned[bins])
                for base, fitted_trees, bins in models
            ]
        )
        offsets = np.arange(0, log_odds.size + 1, len(models), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, 0.5 + 0.5 * np.tanh(log_odds.ravel() / 2)
        )

    return F.arrow_udf(predict, "array<double>")("point", "slots")


@dataclass(frozen=True, eq=False)
class BinnedRows:
    """A training set of ``count`` encoded rows and its feature bins, shared by any number of fits."""

    bins: Bins
    points: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        points_df: DataFrame,
        num_dense_features: int,
        indicators: Sequence[int],
        count: int,
    ) -> "BinnedRows":
        """Compute bins for encoded rows. ``indicators`` gives the one-hot size of each categorical column."""
        return cls(
            Bins(
                _quantile_edges(points_df, num_dense_features, count), list(indicators)
            ),
            points_df,
            count,
        )


@dataclass(frozen=True)
class Fit:
    """One model to train from the initial log-odds ``base``. Returns have weight ``positive_weight``, other orders 1."""

    rows: BinnedRows
    settings: Boosted
    positive_weight: float
    base: float
    seed: int


def fit_ensembles(fits: Sequence[Fit]) -> list[Ensemble]:
    """Train all ensembles together, in as many passes as the longest fit needs unless there are hundreds of fits.

    The fits are independent: none affects the trees of another.
    """
    if not fits:
        return []
    spark = fits[0].rows.points.sparkSession
    configs = [
        BoostingConfig(spec.rows.bins, spec.settings, spec.positive_weight, spec.seed)
        for spec in fits
    ]
    finished = [[] for _ in fits]
    growing = [[] for _ in fits]
    with _Residents(spark, fits) as block_cache:
        while True:
            _start_trees(configs, finished, growing)
            if not any(growing):
                return [
                    Ensemble(config, spec.base, completed)
                    for config, spec, completed in zip(configs, fits, finished)
                ]
            grown_trees = block_cache.deepen(configs, finished, growing)
            for model_id, (completed, active) in enumerate(zip(finished, growing)):
                num_finalized = len(list(takewhile(lambda tree: not tree.buds, active)))
                updated = [
                    grown_trees[model_id, len(completed) + i]
                    for i in range(len(active))
                ]
                completed.extend(updated[:num_finalized])
                active[:] = updated[num_finalized:]


def _start_trees(
    recipes: Sequence[BoostingConfig], finished: Sequence[list], growing: Sequence[list]
) -> None:
    """Add new trees for the next pass to ``growing``, prioritizing the models that need the most passes."""
    capacity = _GROWING_TREES
    models = zip(recipes, finished, growing)
    for config, completed, active in sorted(
        models, key=lambda model: -model[0].settings.tree_count / model[0].settings.wave
    ):
        if capacity > 0 or completed or active:
            active.extend(
                [config.seedling()]
                * config.settings.trees_to_start(len(completed), len(active))
            )
            capacity -= (
                bool(active) * config.settings.wave * (config.settings.max_depth + 1)
            )


class _Residents:
    """Blocks cached on the executors, each with its rows' log-odds for every model that trains on them.

    Every few passes, the newly finished trees are applied to the log-odds and the blocks are checkpointed to the
    shared folder. The previous checkpoint is then deleted, so at most two exist at a time.
    """

    def __init__(self, spark: SparkSession, fits: Sequence[Fit]):
        shared_folder(spark)
        self._spark = spark
        self._blocks = _persist_blocks(_blocks(spark, fits))
        self._absorbed = [0] * len(fits)
        self._passes = 0

    def __enter__(self) -> "_Residents":
        return self

    def __exit__(self, *_) -> None:
        self._release(self._blocks)

    def deepen(
        self,
        recipes: Sequence[BoostingConfig],
        finished: Sequence[list],
        growing: Sequence[list],
    ) -> dict:
        """Run ``BoostingConfig.deepen`` on all growing trees in one pass and return them by model and tree index."""
        unfinished_ids = [
            i
            for i, completed in enumerate(finished)
            if len(completed) < recipes[i].settings.tree_count
        ]
        pending = {
            model_id: finished[model_id][self._absorbed[model_id] :]
            for model_id in unfinished_ids
        }
        finished_counts = list(map(len, finished))
        previous_blocks = self._blocks
        current_blocks = _apply_pending_trees(
            _restore_blocks(previous_blocks), recipes, pending
        )
        self._passes += 1
        if self._passes % _PASSES_PER_CHECKPOINT:
            return _deepen(current_blocks, recipes, finished_counts, growing)
        self._blocks, self._absorbed = _persist_blocks(current_blocks), finished_counts
        try:
            return _deepen(
                _restore_blocks(self._blocks), recipes, finished_counts, growing
            )
        finally:
            self._release(previous_blocks)

    def _release(self, blocks: RDD) -> None:
        blocks.unpersist()
        if checkpoint_file := blocks.getCheckpointFile():
            path = self._spark._jvm.org.apache.hadoop.fs.Path(checkpoint_file)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


def _persist_blocks(blocks: RDD) -> RDD:
    packed_blocks = blocks.map(lambda entry: (entry[0].stowed(), entry[1]))
    packed_blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return packed_blocks


def _restore_blocks(packed_blocks: RDD) -> RDD:
    return packed_blocks.map(lambda entry: (Block.restored(entry[0]), entry[1]))


def _task_counts(spark: SparkSession, fits: Sequence[Fit]) -> dict[BinnedRows, int]:
    """Return the task count of each training set, kept low because every task builds full histograms in every pass.

    Start with enough tasks to bound the rows per task, then split the sets with the most work per task further to
    round the total up towards a multiple of the core count.
    """
    costs = dict.fromkeys((spec.rows for spec in fits), 0)
    num_cores = spark.sparkContext.defaultParallelism
    for spec in fits:
        total_levels = spec.settings.tree_count * spec.settings.max_depth
        costs[spec.rows] += (
            spec.rows.count
            * (len(spec.rows.bins.firsts) + _ROW_OVERHEAD)
            * total_levels
        )
    max_useful_tasks = math.ceil(
        sum(dataset.count for dataset in costs) * _ROW_COST / min_slice_rows(spark)
    )
    tasks = {
        dataset: max(
            math.ceil(dataset.count / _ROWS_PER_TASK), 1 + (max_useful_tasks > 1)
        )
        for dataset in costs
    }
    min_tasks = sum(tasks.values())
    for _ in range(
        min_tasks, min(math.ceil(min_tasks / num_cores) * num_cores, max_useful_tasks)
    ):
        tasks[max(tasks, key=lambda dataset: costs[dataset] / tasks[dataset])] += 1
    return tasks


def _blocks(spark: SparkSession, fits: Sequence[Fit]) -> RDD:
    """Build an RDD of (block, initial log-odds by model) pairs."""
    task_counts = _task_counts(spark, fits)
    datasets = list(task_counts)
    base_log_odds = [
        {i: spec.base for i, spec in enumerate(fits) if spec.rows is dataset}
        for dataset in datasets
    ]
    bin_dtypes = [np.min_scalar_type(dataset.bins.firsts[-1]) for dataset in datasets]

    def bin_dataset(dataset_id: int, dataset: BinnedRows) -> DataFrame:
        bins = dataset.bins

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                binned = bins.cells(batch["point"], batch["slots"]).T
                arrays = {
                    "cells": binned,
                    "labels": batch["label"].to_numpy(),
                    "tickets": batch["ticket"].to_numpy(),
                }
                yield pa.record_batch(
                    {"number": [dataset_id]}
                    | {name: [array.tobytes()] for name, array in arrays.items()}
                )

        labeled_df = dataset.points.selectExpr(
            "point",
            "slots",
            f"tinyint({LABEL}) AS label",
            "xxhash64(order_id) AS ticket",
        )
        partitioned_df = labeled_df.repartition(task_counts[dataset], "ticket")
        return partitioned_df.mapInArrow(
            bin_batches, "number long, cells binary, labels binary, tickets binary"
        )

    def build_blocks(dataset_id: int, chunks: list) -> Iterator[tuple]:
        typed_buffers = zip(zip(*chunks), (bin_dtypes[dataset_id], np.int8, np.int64))
        binned, labels, row_hashes = (
            np.frombuffer(b"".join(buffers), dtype) for buffers, dtype in typed_buffers
        )
        for indices in np.array_split(
            np.arange(len(labels)), math.ceil(len(labels) / BLOCK_ROWS)
        ):
            block = Block.of(
                binned.reshape(len(labels), -1)[indices].T.copy(),
                labels[indices],
                row_hashes[indices],
            )
            yield block, base_log_odds[dataset_id]

    def merge_chunks(rows: Iterator) -> Iterator[tuple]:
        for dataset_id, group in groupby(rows, lambda row: row.number):
            chunks, buffered_rows = [], 0
            for row in group:
                if chunks and buffered_rows + len(row.labels) > BLOCK_ROWS:
                    yield from build_blocks(dataset_id, chunks)
                    chunks, buffered_rows = [], 0
                chunks.append(row[1:])
                buffered_rows += len(row.labels)
            yield from build_blocks(dataset_id, chunks)

    return reduce(
        DataFrame.union, map(bin_dataset, range(len(datasets)), datasets)
    ).rdd.mapPartitions(merge_chunks)


def _apply_pending_trees(
    blocks: RDD, recipes: Sequence[BoostingConfig], pending: dict[int, list[Tree]]
) -> RDD:
    """Add the ``pending`` trees to each block's log-odds. Models that aren't listed are finished and are dropped."""

    def update_log_odds(entry: tuple) -> Iterator[tuple]:
        block, log_odds = entry
        binned = block.cells
        model_ids = log_odds.keys() & pending.keys()
        if model_ids:
            yield block, {
                i: add_trees(log_odds[i], pending[i], recipes[i].bins, binned)
                for i in model_ids
            }

    return blocks.flatMap(update_log_odds)


def _deepen(
    blocks: RDD,
    recipes: Sequence[BoostingConfig],
    counts: Sequence[int],
    growing: Sequence[list],
) -> dict:
    """Run the job for one pass. Each model's ``growing`` trees are indexed after its ``counts`` finished trees."""
    indexed_trees = [
        (model_id, counts[model_id] + i, tree)
        for model_id, active in enumerate(growing)
        for i, tree in enumerate(active)
    ]
    offsets = np.cumsum([0, *map(len, growing)]).tolist()

    def sum_gradients(partition_id: int, entries: Iterator[tuple]) -> Iterator[tuple]:
        for block, log_odds_by_model in entries:
            for model_id, log_odds in log_odds_by_model.items():
                for i, histogram in enumerate(
                    block.all_sums(
                        recipes[model_id], counts[model_id], growing[model_id], log_odds
                    )
                ):
                    yield (offsets[model_id] + i, partition_id), tuple(histogram)

    def grow_tree(keyed_histogram: tuple) -> tuple:
        (flat_index, _), histogram = keyed_histogram
        model_id, tree_index, tree = indexed_trees[flat_index]
        return (model_id, tree_index), tuple(
            recipes[model_id].deepen(tree_index, tree, GradientHistogram(*histogram))
        )

    def assign_reduce_group(keyed_histogram: tuple) -> tuple:
        (flat_index, group), histogram = keyed_histogram
        return (flat_index, group // _FAN_IN), histogram

    num_tasks = num_groups = blocks.getNumPartitions()
    target_reducers = min(
        math.ceil(num_tasks / _TASKS_PER_REDUCER), blocks.context.defaultParallelism
    )
    histograms = blocks.mapPartitionsWithIndex(sum_gradients)
    while True:
        num_groups = math.ceil(num_groups / _FAN_IN)
        num_reducers = min(
            max(target_reducers, math.ceil(num_tasks / _MOST_TASKS_PER_REDUCER)),
            num_groups * offsets[-1],
        )
        histograms = histograms.map(assign_reduce_group).reduceByKey(
            add_sums, num_reducers, lambda key: key[0] + key[1] * offsets[-1]
        )
        if num_groups == 1:
            break
    grown_rdd = histograms.map(grow_tree)
    grown_trees = {key: Tree(*tree) for key, tree in grown_rdd.collect()}
    grown_rdd.cleanShuffleDependencies()
    return grown_trees


def _quantile_edges(
    points_df: DataFrame, num_dense_features: int, count: int
) -> list[list[float]]:
    """Return each dense feature's upper edges for up to ``_MAX_BINS`` approximate quantile bins, omitting the last."""
    values_df = points_df.select(F.posexplode("point").alias("place", "value"))
    grid_step = F.ceil(
        F.least(F.greatest("value", F.lit(-_REACH)), F.lit(_REACH)) * _STEPS
    )
    counts_df = values_df.groupBy("place", (grid_step / _STEPS).alias("edge")).count()
    mid_rank = (
        F.sum("count").over(Window.partitionBy("place").orderBy("edge"))
        - F.col("count") / 2
    )
    is_low_cardinality = F.count("*").over(Window.partitionBy("place")) <= _MAX_BINS
    bins_df = counts_df.withColumn(
        "range",
        F.when(is_low_cardinality, F.col("edge")).otherwise(
            F.floor(mid_rank * _MAX_BINS / count)
        ),
    )
    edges = [[] for _ in range(num_dense_features)]
    for feature_index, _, edge in sorted(
        bins_df.groupBy("place", "range").max("edge").collect()
    ):
        edges[feature_index].append(edge)
    return [feature_edges[:-1] for feature_edges in edges]
