"""Distributed extremely randomised trees of unlimited depth, for ensembles that are larger than their training data.

The upper levels of all trees (the *top trees*) are grown in shared passes: for every splittable node, tasks compute
the feature min/max and then the class counts of their own rows. A node that is small enough becomes a *subtree root*.
Subtrees are packed into *subtree partitions* with a bounded row count, each row is shuffled once to every partition it
belongs to, and one task grows a partition's subtrees (after Panda et al., 2009). The model is a table of subtree
partitions, and scoring routes rows to them in the same way.

Only top trees are collected to the driver. If they would be too large together, trees are grown in several batches.

In column and field names, ``grove`` is a tree batch, ``plot`` a subtree partition and ``stem`` a subtree root.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backhaul.models import random_cuts
from backhaul.models.random_cuts import (
    VOTE_SCALE,
    ExtraTrees,
    Level,
    Nodes,
    Rules,
    count_above,
    input_matrix,
    derive_seeds,
)
from backhaul.operators.joins import lookup, union_all
from backhaul.operators.skew import MAX_SLICES, slice_count
from backhaul.roles import LABEL
from backhaul.runtime import checkpoint, checkpoint_in_order, create_local_df
from backhaul.sources.store import Store

# Pickle this module by value with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(random_cuts)

# Approximate cost of processing one row, relative to a row in a window operation.
_ROW_COST = 8
_STEM_ROWS = 100_000
_PLOT_ROWS = 450_000
_STEMS_PER_GROVE = 1 << 17
# Number of (row, tree) pairs that a task traverses at a time.
_PAIRS_AT_ONCE = 1 << 17

_SUBTREES_SCHEMA = """grove int, plot int, place array<int>, cut array<double>, left array<int>, vote array<long>,
    gain array<double>, stem_plot array<int>, stem_root array<int>"""
_TOP_TREE_PARTITION = -1


@dataclass(frozen=True)
class Woodland:
    """A fitted extra-trees ensemble.

    ``plots`` is the table of subtree partitions, ``groves`` the tree count per batch and ``rows`` the training row
    count. Each batch stores its top trees in partition -1, where ``stem_plot`` and ``stem_root`` map each leaf to the
    partition and root of its subtree.
    """

    rules: Rules
    groves: Sequence[int]
    rows: int
    plots: DataFrame

    @classmethod
    def fit(
        cls, features_df: DataFrame, rules: Rules, rows: int, returns: int, seed: int
    ) -> "Woodland":
        """Fit every tree on all of ``features_df``, given its row count ``rows`` and positive count ``returns``."""
        num_tasks = slice_count(features_df.sparkSession, rows, _ROW_COST)
        num_trees = rules.settings.tree_count
        labelled_df = features_df.selectExpr(
            "order_id", "point", "slots", f"int({LABEL}) AS load"
        )
        partitioned_df = checkpoint_in_order(
            labelled_df.repartition(num_tasks, "order_id").drop("order_id")
        )
        max_subtree_rows = min(math.ceil(rows / num_tasks), _STEM_ROWS)
        tree_seeds = derive_seeds(
            derive_seeds(np.array([seed % 2**64], np.uint64), 1),
            1 + np.arange(num_trees),
        )
        seed_batches = np.array_split(
            tree_seeds,
            math.ceil(num_trees / max(1, _STEMS_PER_GROVE * max_subtree_rows // rows)),
        )
        batch_dfs = []
        for batch_id, seeds in enumerate(seed_batches):
            roots = Level(
                seeds,
                np.zeros(len(seeds), int),
                np.tile([[rows], [returns]], len(seeds)),
            )
            batch_dfs.append(
                checkpoint(
                    _grow_tree_batch(
                        partitioned_df, rules, roots, max_subtree_rows, batch_id
                    )
                )
            )
        return cls(rules, list(map(len, seed_batches)), rows, union_all(batch_dfs))

    def score(self, features_df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the weighted return rate of each row's leaf, averaged over all trees.

        Identical feature vectors are deduplicated and scored once.
        """
        key_expr = "concat_ws(':', xxhash64(point, slots), xxhash64(1, point, slots))"
        keyed_df = checkpoint(features_df.withColumn("_point_key", F.expr(key_expr)))
        row_count = keyed_df.count()
        distinct_df = keyed_df.selectExpr(
            "point", "slots", "_point_key AS load"
        ).dropDuplicates(["load"])
        partitioned_df = distinct_df.repartition(
            slice_count(features_df.sparkSession, row_count, _ROW_COST),
            F.xxhash64("load"),
        )
        num_replicas = max(1, round(row_count / self.rows))
        votes_df = union_all(
            self._votes(partitioned_df, batch_id, num_replicas)
            for batch_id in range(len(self.groves))
        )
        scores_df = votes_df.groupBy("_point_key").agg(
            (F.sum("votes") / (VOTE_SCALE * sum(self.groves))).alias(name)
        )
        return lookup(keyed_df, checkpoint(scores_df), "_point_key").select(
            *features_df.columns, name
        )

    def importances(self) -> np.ndarray:
        """Return each encoded feature's share of the total impurity decrease."""
        gains = np.zeros(len(self.rules.columns))
        splits_df = self.plots.selectExpr("inline(arrays_zip(place, gain))")
        for feature_idx, gain in splits_df.groupBy("place").sum("gain").collect():
            gains[feature_idx] = gain
        return gains / (gains.sum() or 1.0)

    def save(self, store: Store, name: str) -> None:
        """Save the model as ``name``, overwriting any previous version."""
        rules = asdict(self.rules) | {"columns": self.rules.columns.tolist()}
        store.write(
            name,
            self.plots,
            document={"rules": rules, "groves": self.groves, "rows": self.rows},
        )

    @classmethod
    def load(cls, store: Store, name: str) -> "Woodland":
        """Load the model last saved as ``name``."""
        metadata = store.read_document(name)
        rules = metadata["rules"]
        rules |= {
            "settings": ExtraTrees(**rules["settings"]),
            "columns": np.array(rules["columns"]),
        }
        return cls(
            Rules(**rules), metadata["groves"], metadata["rows"], store.read(name)
        )

    def _votes(self, df: DataFrame, grove: int, num_replicas: int) -> DataFrame:
        """Return each feature vector's votes from each subtree partition of tree batch ``grove``.

        Inputs larger than the training set are salted across ``num_replicas`` copies of each partition.
        """
        rules = self.rules
        batch_df = self.plots.where(f"grove = {grove}")
        top_trees = (
            batch_df.where(f"plot = {_TOP_TREE_PARTITION}")
            .drop("grove", "plot")
            .toArrow()
        )
        *node_arrays, subtree_partitions, subtree_roots = (
            column[0].values.to_numpy() for column in top_trees.columns
        )
        routed_df = _route_to_subtree_partitions(
            df,
            rules,
            Nodes(*node_arrays),
            self.groves[grove],
            subtree_partitions,
            subtree_roots,
        )

        def score_partition(routed_rows: pa.Table, subtree_table: pa.Table) -> pa.Table:
            votes = routed_rows["votes"].to_numpy().copy()
            if len(routed_rows) and len(subtree_table):
                subtrees = Nodes(
                    *(
                        subtree_table[field][0].values.to_numpy()
                        for field in Nodes._fields
                    )
                )
                matrix, rows, roots = random_cuts.unpack_routed_rows(routed_rows)
                np.add.at(
                    votes,
                    rows,
                    subtrees.vote[rules.descend(subtrees, matrix, rows, roots)],
                )
            return pa.table({"_point_key": routed_rows["load"], "votes": votes})

        num_groups = max(1, subtree_partitions.max() + 1) * num_replicas
        salted_df = routed_df.withColumn(
            "plot",
            F.expr(f"int(plot * {num_replicas} + pmod(hash(load), {num_replicas}))"),
        )
        replica_ids = F.explode(
            F.expr(f"sequence(plot * {num_replicas}, (plot + 1) * {num_replicas} - 1)")
        )
        replicas_df = batch_df.where(f"plot != {_TOP_TREE_PARTITION}").withColumn(
            "plot", replica_ids
        )
        cogrouped = _group_by_subtree_partition(salted_df, num_groups).cogroup(
            _group_by_subtree_partition(replicas_df, num_groups)
        )
        return cogrouped.applyInArrow(score_partition, "_point_key string, votes long")


def _grow_tree_batch(
    df: DataFrame, rules: Rules, roots: Level, max_subtree_rows: int, grove: int
) -> DataFrame:
    top_trees, node_ids, subtree_level = _grow_top_trees(
        df, rules, roots, max_subtree_rows
    )
    subtree_sizes = subtree_level.counts[0]
    rows_per_partition = min(
        math.ceil(
            subtree_sizes.sum() / slice_count(df.sparkSession, subtree_sizes.sum())
        ),
        _PLOT_ROWS,
    )
    partition_ids = (subtree_sizes.cumsum() - subtree_sizes) // max(
        rows_per_partition, 1
    )
    subtree_partitions, subtree_roots = np.full((2, len(top_trees.left)), -1)
    subtree_partitions[node_ids], subtree_roots[node_ids] = partition_ids, np.arange(
        len(partition_ids)
    ) - np.searchsorted(partition_ids, partition_ids)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SUBTREES_SCHEMA))

    def grow_subtrees(routed_rows: pa.Table) -> pa.Table:
        partition_id, (matrix, rows, root_ids) = routed_rows["plot"][
            0
        ].as_py(), random_cuts.unpack_routed_rows(routed_rows)
        nodes = rules.grow(
            subtree_level.only(partition_ids == partition_id),
            matrix,
            routed_rows["load"].to_numpy(),
            rows,
            root_ids,
        )
        fields = {name: values.tolist() for name, values in nodes._asdict().items()}
        return pa.Table.from_pylist(
            [{"grove": grove, "plot": partition_id, **fields}], arrow_schema
        )

    routed_df = _route_to_subtree_partitions(
        df, rules, top_trees, len(roots.lots), subtree_partitions, subtree_roots
    ).where("size(roots) > 0")
    top_trees_row = [
        grove,
        _TOP_TREE_PARTITION,
        *(
            values.tolist()
            for values in (*top_trees, subtree_partitions, subtree_roots)
        ),
    ]
    subtrees_df = _group_by_subtree_partition(
        routed_df, partition_ids.max(initial=0) + 1
    ).applyInArrow(grow_subtrees, _SUBTREES_SCHEMA)
    return subtrees_df.union(
        create_local_df(df.sparkSession, [top_trees_row], _SUBTREES_SCHEMA)
    )


def _grow_top_trees(
    df: DataFrame, rules: Rules, level: Level, max_subtree_rows: int
) -> tuple[Nodes, np.ndarray, Level]:
    """Split all nodes with more than ``max_subtree_rows`` rows.

    Returns the top trees, and the node IDs and state of their subtree roots.
    """
    trees = len(level.lots)
    top_trees = rules.leaves(level, 0)
    pending_subtrees = []
    while True:
        node_ids = np.arange(len(top_trees.left) - len(level.lots), len(top_trees.left))
        can_split = rules.may_split(level)
        is_small = level.counts[0] <= max_subtree_rows
        pending_subtrees.append(
            (node_ids[can_split & is_small], *level.only(can_split & is_small))
        )
        node_ids = node_ids[can_split & ~is_small]
        level = level.only(can_split & ~is_small)
        if not len(node_ids):
            node_ids, *level_fields = (
                np.concatenate(parts, axis=-1) for parts in zip(*pending_subtrees)
            )
            return top_trees, node_ids, Level(*level_fields)
        features = rules.draw_places(level.lots)
        thresholds = rules.draw_cuts(
            level.lots,
            *_collect_split_stats(df, rules, top_trees, trees, node_ids, features),
        )
        right_counts = _collect_split_stats(
            df, rules, top_trees, trees, node_ids, features, thresholds
        ).astype(np.int64)
        top_trees, level = rules.split(
            top_trees, node_ids, level, (features, thresholds, right_counts)
        )


def _collect_split_stats(
    df: DataFrame,
    rules: Rules,
    top_trees: Nodes,
    trees: int,
    node_ids: np.ndarray,
    features: np.ndarray,
    thresholds=None,
) -> np.ndarray:
    """Aggregate split statistics for the leaves ``node_ids`` in one pass.

    Returns the min and max of each candidate feature or, if ``thresholds`` is given, the counts above each threshold.
    """
    node_positions = np.full(len(top_trees.left), -1)
    node_positions[node_ids] = np.arange(len(node_ids))
    roots = random_cuts.find_ancestor_roots(top_trees, trees, node_ids)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((2, *features.shape)) + (
            [[[np.inf]], [[-np.inf]]] if thresholds is None else 0
        )
        for batch, matrix, rows, leaves in rules.follow(
            top_trees, roots, batches, _PAIRS_AT_ONCE
        ):
            order = np.flatnonzero(node_positions[leaves] >= 0)
            order = order[leaves[order].argsort()]
            rows = rows[order]
            positions = node_positions[leaves[order]]
            values = rules.values(matrix, rows, features[:, positions])
            starts = np.flatnonzero(np.diff(positions, prepend=-1))
            if thresholds is None:
                for bounds, ufunc in zip(stats, (np.minimum, np.maximum)):
                    bounds[:, positions[starts]] = ufunc(
                        bounds[:, positions[starts]], ufunc.reduceat(values, starts, 1)
                    )
            else:
                stats[:, :, positions[starts]] += count_above(
                    values,
                    thresholds[:, positions],
                    batch["load"].to_numpy()[rows],
                    starts,
                )
        yield pa.record_batch(
            [np.arange(features.size), *stats.reshape(2, -1)],
            names=["option", "one", "other"],
        )

    first_agg, second_agg = (F.min, F.max) if thresholds is None else (F.sum, F.sum)
    partial_stats_df = df.mapInArrow(
        aggregate_partition, "option long, one double, other double"
    )
    merged_stats = (
        partial_stats_df.groupBy("option")
        .agg(first_agg("one"), second_agg("other"))
        .toArrow()
        .sort_by("option")
    )
    return np.array([column.to_numpy() for column in merged_stats.columns[1:]]).reshape(
        2, *features.shape
    )


def _route_to_subtree_partitions(
    df: DataFrame,
    rules: Rules,
    top_trees: Nodes,
    trees: int,
    subtree_partitions: np.ndarray,
    subtree_roots: np.ndarray,
) -> DataFrame:
    """Emit one row per input row and subtree partition (``plot``) that it reaches.

    Each row holds its features (``inputs``), its payload (``load``) and the subtree ``roots`` it starts from in that
    partition. The ``votes`` from leaves that have no subtree are attached to an arbitrary partition.
    """
    num_partitions = max(1, subtree_partitions.max() + 1)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix, rows, leaves in rules.follow(
            top_trees, np.arange(trees), batches, _PAIRS_AT_ONCE
        ):
            fallback_partitions = (
                matrix.view(np.uint32).sum(axis=1, dtype=np.int64) % num_partitions
            )
            routing_keys = rows * num_partitions + np.where(
                subtree_partitions[leaves] < 0,
                fallback_partitions[rows],
                subtree_partitions[leaves],
            )
            order = routing_keys.argsort()
            (routing_keys, starts), leaves = (
                np.unique(routing_keys[order], return_index=True),
                leaves[order],
            )
            has_subtree = subtree_partitions[leaves] >= 0
            offsets = np.r_[
                0, np.add.reduceat(has_subtree, starts, dtype=int).cumsum()
            ].astype(np.int32)
            yield pa.record_batch(
                {
                    "plot": (routing_keys % num_partitions).astype(np.int32),
                    "inputs": pa.array(map(bytes, matrix), pa.binary()).take(
                        routing_keys // num_partitions
                    ),
                    "load": batch["load"].take(routing_keys // num_partitions),
                    "roots": pa.ListArray.from_arrays(
                        offsets, subtree_roots[leaves[has_subtree]].astype(np.int32)
                    ),
                    "votes": np.add.reduceat(
                        top_trees.vote[leaves] * ~has_subtree, starts
                    ),
                }
            )

    payload_type = dict(df.dtypes)["load"]
    return df.mapInArrow(
        route_batches,
        f"plot int, inputs binary, load {payload_type}, roots array<int>, votes long",
    )


def _group_by_subtree_partition(rows: DataFrame, num_partitions: int) -> GroupedData:
    return rows.repartitionById(int(min(num_partitions, MAX_SLICES)), "plot").groupBy(
        "plot"
    )
