"""Test gradient boosting against a reference implementation, against hand-computed values and across partitionings."""

import math
import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from backhaul.models import boosting
from backhaul.models.boosting import BinnedRows, Fit, fit_ensembles
from backhaul.models.trees import (
    BLOCK_ROWS,
    Bins,
    Block,
    Boosted,
    BoostingConfig,
    Tree,
    add_trees,
)
from backhaul.runtime import checkpoint_folder, create_local_df
from tests.support import SKEW_CONF, settings

ROWS = 10_000
NO_SUBSAMPLING = {"subsample": 1.0, "column_share": 1.0}


@pytest.fixture(scope="module")
def binned(spark):
    points_df = spark.range(ROWS).selectExpr(
        "string(id) AS order_id",
        "int(sin(id) + cos(3 * id) + sin(id * id) + id % 2 / 2 > 0.8) AS is_returned",
        "array(sin(id), cos(3 * id), double(id % 3)) AS point",
        "array(int(IF(id % 7 = 0, -1, 3 + id % 2))) AS slots",
    )
    return BinnedRows.of(points_df, 3, [2], ROWS)


@pytest.fixture(scope="module")
def table(binned):
    """Return the bin indices and labels of all rows."""
    batch = pa.concat_batches(binned.points.toArrow().to_batches())
    return (
        binned.bins.cells(batch["point"], batch["slots"]),
        batch["is_returned"].to_numpy(),
    )


def fit(binned: BinnedRows, learner: Boosted, positive_weight: float = 1.0) -> Fit:
    return Fit(binned, learner, positive_weight, base=0.0, seed=0)


def compute_gradients_and_hessians(log_odds, labels, positive_weight=1.0):
    probs = 1 / (1 + np.exp(-log_odds))
    weights = np.where(labels, positive_weight, 1.0)
    return weights * (probs - labels), weights * probs * (1 - probs)


def compute_reference_log_odds(
    bins: Bins, bin_ids, labels, learner: Boosted, positive_weight: float
):
    """Compute reference log-odds by growing each tree recursively with an exhaustive split search over the rows."""
    split_masks = [
        np.isin(bin_ids[bins.column[split]], range(split, split + span))
        for split, span in enumerate(bins.span)
    ]
    log_odds = np.zeros(len(labels))

    def compute_step_and_score(node_mask):
        gradient = np.sign(gradients[node_mask].sum()) * max(
            abs(gradients[node_mask].sum()) - learner.l1, 0
        )
        return gradient / (hessians[node_mask].sum() + learner.l2), gradient**2 / (
            hessians[node_mask].sum() + learner.l2
        )

    def compute_gain(node_mask, split_mask):
        child_masks = node_mask & split_mask, node_mask & ~split_mask
        if any(
            mask.sum() < learner.min_leaf_rows
            or hessians[mask].sum() < learner.min_child_weight
            for mask in child_masks
        ):
            return 0
        return (
            sum(compute_step_and_score(mask)[1] for mask in child_masks)
            - compute_step_and_score(node_mask)[1]
        )

    def compute_leaf_values(node_mask, remaining_depth):
        best_split = (
            max(split_masks, key=lambda split_mask: compute_gain(node_mask, split_mask))
            if remaining_depth
            else None
        )
        if (
            best_split is None
            or compute_gain(node_mask, best_split) <= learner.min_gain
        ):
            return (
                -learner.learning_rate
                * compute_step_and_score(node_mask)[0]
                * node_mask
            )
        return compute_leaf_values(
            node_mask & best_split, remaining_depth - 1
        ) + compute_leaf_values(node_mask & ~best_split, remaining_depth - 1)

    for _ in range(learner.tree_count):
        gradients, hessians = compute_gradients_and_hessians(
            log_odds, labels, positive_weight
        )
        log_odds += compute_leaf_values(np.ones(len(labels), bool), learner.max_depth)
    return log_odds


def test_distributed_training_matches_reference_implementation(
    binned, table, monkeypatch
):
    task_counts = []
    original_deepen = boosting._deepen

    def deepen_spy(blocks, *args):
        task_counts.append(blocks.getNumPartitions())
        return original_deepen(blocks, *args)

    monkeypatch.setattr(boosting, "_deepen", deepen_spy)
    learner = Boosted(
        2,
        3,
        0.5,
        l1=4.0,
        l2=9.0,
        min_gain=25.0,
        min_child_weight=150.0,
        overlap=0,
        **NO_SUBSAMPLING,
    )
    (model,) = fit_ensembles([fit(binned, learner, 2.0)])

    assert len(task_counts) == 8 and min(task_counts) > 1
    expected = compute_reference_log_odds(binned.bins, *table, learner, 2.0)
    assert add_trees(0.0, model.trees, binned.bins, table[0]) == pytest.approx(
        expected, abs=1e-3
    )


def test_regularized_stumps_match_hand_computed_values(spark):
    # Each child has a gradient sum of 1 or -1 and a Hessian sum of 1, so the gain is 2 T^2 / (1 + L2) with T = 1 - L1.
    rows = [
        (str(i), label, [float(i >= 4)], [])
        for i, label in enumerate([0, 0, 0, 1, 1, 1, 1, 0])
    ]
    points_df = create_local_df(
        spark,
        rows,
        "order_id string, is_returned int, point array<double>, slots array<int>",
    )
    stump = Boosted(1, 1, 1.0, min_leaf_rows=1, **NO_SUBSAMPLING)
    binned_rows = BinnedRows.of(points_df, 1, [], 8)
    expected_gain_and_value = {
        stump: (1, 0.5),
        replace(stump, l2=3.0): (0.5, 0.25),
        replace(stump, l1=0.5): (0.25, 0.25),
        replace(stump, l1=1.0): (0, 0),
        replace(stump, min_gain=0.99): (1, 0.5),
        replace(stump, min_gain=1.0): (0, 0),
        replace(stump, min_child_weight=1.01): (0, 0),
        replace(stump, min_leaf_rows=5): (0, 0),
    }
    models = fit_ensembles(
        [fit(binned_rows, learner) for learner in expected_gain_and_value]
    )

    actual = [
        (model.recipe.gains(model.trees[0])[0], model.trees[0].value[-1])
        for model in models
    ]
    assert actual == list(expected_gain_and_value.values())


def test_overlapping_trees_match_sequential_newton_steps(binned, table):
    sequential = Boosted(6, 2, 0.3, **NO_SUBSAMPLING)
    overlapping = Boosted(40, 2, 0.05, **NO_SUBSAMPLING)
    models, (bin_ids, labels) = (
        fit_ensembles([fit(binned, sequential), fit(binned, overlapping)]),
        table,
    )

    for model, learner, tolerance in zip(
        models, (sequential, overlapping), (1e-4, 0.01)
    ):
        log_odds = np.zeros(ROWS)
        for tree in model.trees:
            leaves = tree.leaves_of(binned.bins, bin_ids)
            gradients, hessians = (
                np.bincount(leaves, values)[leaves]
                for values in compute_gradients_and_hessians(log_odds, labels)
            )
            assert (
                np.abs(
                    tree.value[leaves]
                    + learner.learning_rate * gradients / (hessians + 1)
                ).max()
                < tolerance
            )
            log_odds += tree.value[leaves]

    def compute_log_loss(logits) -> float:
        return np.logaddexp(0, np.where(labels, -logits, logits)).mean()

    assert (
        compute_log_loss(log_odds)
        < 1.02
        * compute_log_loss(
            compute_reference_log_odds(binned.bins, bin_ids, labels, overlapping, 1.0)
        )
        < 0.9 * math.log(2)
    )


def test_batched_fits_add_no_spark_jobs_and_leave_largest_model_unchanged(
    spark, binned
):
    learners = [Boosted(2 + i, 1 + i // 6, 0.1, subsample=0.8) for i in range(12)]

    def fit_and_count_jobs(job_group: str, selected_learners: list) -> tuple[int, dict]:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        models = fit_ensembles([fit(binned, learner) for learner in selected_learners])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        assert [len(model.trees) for model in models] == [
            learner.tree_count for learner in selected_learners
        ]
        return (
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)),
            models[-1].to_document(),
        )

    num_jobs, largest_model = fit_and_count_jobs("alone", learners[-1:])
    assert num_jobs >= 6 and fit_and_count_jobs("together", learners) == (
        num_jobs,
        largest_model,
    )


def test_training_is_invariant_to_partitioning_and_cache_loss_and_cleans_up_checkpoints(
    spark, binned, monkeypatch
):
    specs = [fit(binned, Boosted(6, 3, 0.2, subsample=0.7, column_share=0.7), 2.0)]
    (baseline_model,) = fit_ensembles(specs)
    checkpoint_dir = Path(urlparse(checkpoint_folder(spark)).path)
    checkpoint_counts = []
    original_deepen = boosting._deepen

    def evict_cache_and_deepen(blocks, *args):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )
        result = original_deepen(blocks, *args)
        checkpoint_counts.append(
            len(set(checkpoint_dir.glob("rdd-*")) - initial_checkpoints)
        )
        return result

    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    for name, value in {
        "_deepen": evict_cache_and_deepen,
        "_PASSES_PER_CHECKPOINT": 5,
        "_FAN_IN": 3,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 700)
    with settings(spark, SKEW_CONF):
        (recovered_model,) = fit_ensembles(specs)

    assert recovered_model.to_document() == baseline_model.to_document()
    assert [tree.sums[2, 0] for tree in recovered_model.trees] == pytest.approx(
        [0.7 * ROWS] * 6, rel=0.03
    )
    assert (
        max(checkpoint_counts) == 2
        and set(checkpoint_dir.glob("rdd-*")) == initial_checkpoints
    )


def test_model_queued_by_concurrency_limit_grows_identical_trees(binned, monkeypatch):
    monkeypatch.setattr(boosting, "_GROWING_TREES", 1)
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 2)
    first, second = fit_ensembles([fit(binned, Boosted(4, 1, 0.2))] * 2)
    assert len(second.trees) == 4 and second.to_document() == first.to_document()


def test_bundled_histograms_match_bin_counts_for_full_block():
    rng = np.random.default_rng(0)
    bins = Bins([[0.0], [-1.0, 0.0, 1.0], []], [1, 400])
    slots = np.column_stack([np.full(BLOCK_ROWS, -1), rng.integers(4, 404, BLOCK_ROWS)])
    bin_ids = bins.cells(
        pa.array(list(rng.normal(size=(BLOCK_ROWS, 3)))), pa.array(list(slots))
    )
    block = Block.of(bin_ids, np.ones(BLOCK_ROWS), np.arange(BLOCK_ROWS))
    config = BoostingConfig(bins, Boosted(**NO_SUBSAMPLING), 1.0, 0)
    sums = block.sums(
        config,
        0,
        config.seedling(),
        np.zeros(BLOCK_ROWS, int),
        np.full(BLOCK_ROWS, -50.0),
    )
    counts = np.bincount(bin_ids.ravel(), minlength=len(bins.column))

    assert len(block.codes) == 2
    assert np.array_equal(sums.cells[:, 0], [-config.unit * counts, 0 * counts, counts])


@pytest.mark.parametrize("buds", [3, 255, 256])
def test_frontier_histograms_match_bin_counts_and_large_frontiers_skip_bundles(buds):
    rng = np.random.default_rng(2)
    bins = Bins([[0.0], [-1.0, 0.0, 1.0]], [3])
    num_rows = 3_000
    bin_ids = bins.cells(
        pa.array(list(rng.normal(size=(num_rows, 2)))),
        pa.array(list(rng.integers(2, 5, (num_rows, 1)))),
    )
    block = Block.of(bin_ids, np.ones(num_rows), np.arange(num_rows))
    config = BoostingConfig(bins, Boosted(**NO_SUBSAMPLING), 1.0, 0)
    nodes = np.arange(511)
    leaves = rng.integers(255, 511, num_rows)
    splits = np.where(nodes < 255, 1, 0)
    left_children = np.where(nodes < 255, 2 * nodes + 1, nodes)
    tree = Tree(
        splits,
        left_children,
        0.0 * nodes,
        np.zeros((3, 511)),
        8,
        list(range(255, 255 + buds)),
    )
    sums = (block._replace(codes=None) if buds > 3 else block).sums(
        config, 0, tree, leaves, np.zeros(num_rows)
    )

    per_row_stats = np.array([-config.unit / 2, config.unit / 4, 1])
    counts = [
        np.bincount(bin_ids[:, leaves == node].ravel(), minlength=len(bins.column))
        for node in tree.buds
    ]
    assert np.array_equal(sums.cells, np.multiply.outer(per_row_stats, counts))
    assert np.array_equal(
        sums.nodes, np.multiply.outer(per_row_stats, np.bincount(leaves, minlength=511))
    )


def test_task_payload_unpickles_without_package_installed():
    payload = cloudpickle.dumps(
        (BoostingConfig(Bins([[0.0]], [2]), Boosted(), 1.0, 0), Block, add_trees)
    )
    script = "import pickle, sys; sys.modules['backhaul'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_rejects_negative_penalties():
    with pytest.raises(ValueError, match="negative"):
        Boosted(l2=-1.0)


@pytest.mark.parametrize("depth, rows", [(0, 5), (4, 7), (4, 4_000), (8, 4_000)])
def test_leaf_assignment_matches_reference_and_small_trees_skip_traversal(
    depth, rows, monkeypatch
):
    rng = np.random.default_rng(depth)
    bins = Bins([[0.0], [-1.0, 0.0, 1.0], [-0.5, 0.5]], [3])
    slots = rng.choice([-1, 3, 4, 5], (rows, 1))
    bin_ids = bins.cells(
        pa.array(list(rng.normal(size=(rows, 3)))), pa.array(list(slots))
    )
    nodes = np.arange(2 ** (depth + 1) - 1)
    splits = rng.choice(np.flatnonzero(bins.span), len(nodes)) * (nodes < 2**depth - 1)
    tree = Tree(
        splits,
        np.where(splits > 0, 2 * nodes + 1, nodes),
        0.0 * nodes,
        np.zeros((3, len(nodes))),
        depth,
    )

    def find_leaf(row, node=0):
        while split := splits[node]:
            node = tree.left[node] + (
                split <= row[bins.column[split]] < split + bins.span[split]
            )
        return node

    if (depth, rows) == (4, 4_000):
        monkeypatch.delattr(Tree, "_descend")
    assert tree.leaves_of(bins, bin_ids).tolist() == list(map(find_leaf, bin_ids.T))


@pytest.mark.parametrize("subsample", [0.6, 1.0])
def test_batched_root_histograms_match_per_tree_histograms(subsample):
    rng = np.random.default_rng(1)
    bins = Bins([[0.0], [-1.0, 0.0, 1.0]], [3])
    bin_ids = bins.cells(
        pa.array(list(rng.normal(size=(900, 2)))),
        pa.array(list(rng.integers(2, 5, (900, 1)))),
    )
    block = Block.of(bin_ids, rng.integers(2, size=900), np.arange(900))
    log_odds = rng.normal(size=900)
    config = BoostingConfig(bins, Boosted(subsample=subsample), 2.5, 0)
    batched_sums = block.all_sums(config, 5, [config.seedling()] * 3, log_odds)

    for tree_index, sums in zip((5, 6, 7), batched_sums, strict=True):
        expected = block.sums(
            config, tree_index, config.seedling(), np.zeros(900, int), log_odds
        )
        assert all(map(np.array_equal, sums, expected))


@pytest.fixture(scope="module")
def large_block():
    """Return the bins and a block of 250,000 positive rows with 12 numeric features of 32 bins each."""
    num_rows = 250_000
    bins = Bins([list(range(31))] * 12, [])
    bin_ids = (
        np.random.default_rng(4).integers(32, size=(12, num_rows))
        + bins.firsts[:-1, None]
    ).astype(np.uint16)
    return bins, Block.of(bin_ids, np.ones(num_rows), np.arange(num_rows))


def test_large_block_bundles_feature_pairs_and_keeps_sums_exact(large_block):
    bins, block = large_block
    config = BoostingConfig(bins, Boosted(**NO_SUBSAMPLING), 1.0, 0)
    num_rows = len(block.labels)
    counts = np.bincount(block.cells.ravel())

    assert len(block.codes) == 6
    for log_odds, gradient, hessian in [
        (-50.0, -config.unit, 0),
        (0.0, -config.unit / 2, config.unit / 4),
    ]:
        sums = block.sums(
            config,
            0,
            config.seedling(),
            np.zeros(num_rows, int),
            np.full(num_rows, log_odds),
        )
        assert np.array_equal(
            sums.cells[:, 0], np.multiply.outer([gradient, hessian, 1], counts)
        )
        assert sums.nodes[:, 0].tolist() == [
            gradient * num_rows,
            hessian * num_rows,
            num_rows,
        ]


def test_block_round_trips_through_compact_form(large_block):
    _, block = large_block
    assert sum(array.nbytes for array in block.stowed()) < block.cells.nbytes
    assert all(map(np.array_equal, Block.restored(block.stowed()), block))


def test_task_count_does_not_grow_with_shuffle_partitions(spark, binned):
    with settings(spark, SKEW_CONF | {"spark.sql.shuffle.partitions": 200}):
        blocks = boosting._blocks(spark, [fit(binned, Boosted())])
    assert blocks.getNumPartitions() == max(2, spark.sparkContext.defaultParallelism)


def test_task_counts_fill_whole_waves_and_favor_heaviest_workload(spark, binned):
    num_cores = spark.sparkContext.defaultParallelism
    light, heavy = (
        replace(binned, count=250_000 * num_cores + extra_rows) for extra_rows in (0, 1)
    )
    task_counts = boosting._task_counts(
        spark, [fit(light, Boosted()), *[fit(heavy, Boosted())] * 3]
    )
    assert task_counts == {light: max(2, num_cores), heavy: 2 * num_cores}
