import numpy as np
import pytest

from backhaul.models import extra_trees
from backhaul.models.extra_trees import Woodland
from backhaul.models.random_cuts import (
    VOTE_SCALE,
    ExtraTrees,
    Level,
    Rules,
    derive_seeds,
)
from backhaul.runtime import create_local_df
from backhaul.sources.store import Store
from tests.support import collect_by_key

SCHEMA = "order_id string, is_returned int, point array<double>, slots array<int>"


def test_selects_valid_split_with_lowest_weighted_impurity():
    # Two of the eight rows are positives with weight 3, so the Gini impurity is 2 * 6 * 6 / 12 = 6. The first split
    # would leave only two rows in one child. The second has impurity 2 * 1 * 6 / 7 + 0, and the third 3 + 3.
    rules = Rules(ExtraTrees(min_leaf_rows=3), 9, np.arange(9), positive_weight=3.0)
    root = Level(np.ones(1, np.uint64), np.zeros(1, int), np.array([[8], [2]]))
    candidate_splits = (
        np.array([[4], [7], [1]]),
        np.array([[0.1], [0.2], [0.3]]),
        np.array([[[2], [3], [4]], [[2], [2], [1]]]),
    )
    nodes, children = rules.split(
        rules.leaves(root, 0), np.zeros(1, int), root, candidate_splits
    )

    assert (nodes.place[0], nodes.cut[0], nodes.gain[0]) == (
        7,
        0.2,
        pytest.approx(6 - 12 / 7),
    )
    assert nodes.vote / VOTE_SCALE == pytest.approx([0.5, 0, 6 / 7])
    assert children.counts.tolist() == [[5, 3], [0, 2]]


def test_samples_distinct_features_and_thresholds_uniformly():
    rules = Rules(ExtraTrees(), 17, np.arange(17), 1.0)
    seeds = derive_seeds(np.arange(20_000, dtype=np.uint64), 1)
    feature_ids = rules.draw_places(seeds)
    thresholds = rules.draw_cuts(
        seeds, np.full((4, 20_000), 2.0), np.full((4, 20_000), 6.0)
    )

    assert len(feature_ids) == 4 and np.diff(np.sort(feature_ids, axis=0), axis=0).all()
    assert np.bincount(feature_ids.ravel()) == pytest.approx(
        [80_000 / 17] * 17, rel=0.05
    )
    assert np.histogram(thresholds, 8, (2, 6))[0] == pytest.approx(
        [10_000] * 8, rel=0.05
    )


def compute_reference_leaf_probabilities(
    rules: Rules, x_train, labels, x_test, seed, depth=0
):
    """Grow one tree recursively on dense features and return the leaf probability of each row in ``x_test``."""

    def compute_impurity(node_labels) -> float:
        weighted_negatives = (node_labels == 0).sum()
        weighted_positives = rules.positive_weight * node_labels.sum()
        return (
            2
            * weighted_negatives
            * weighted_positives
            / (weighted_negatives + weighted_positives)
        )

    feature_ids = rules.draw_places(seed)[:, 0]
    min_leaf_rows = rules.settings.min_leaf_rows
    thresholds = rules.draw_cuts(
        seed,
        x_train[:, feature_ids].min(axis=0)[:, None],
        x_train[:, feature_ids].max(axis=0)[:, None],
    )[:, 0]
    candidate_splits = [
        (
            compute_impurity(labels[~train_right])
            + compute_impurity(labels[train_right]),
            i,
            train_right,
            x_test[:, feature_id] > threshold,
        )
        for i, (feature_id, threshold) in enumerate(zip(feature_ids, thresholds))
        if min_leaf_rows
        <= (train_right := x_train[:, feature_id] > threshold).sum()
        <= len(labels) - min_leaf_rows
    ]
    weighted_positives = rules.positive_weight * labels.sum()
    probs = np.full(
        len(x_test), weighted_positives / (weighted_positives + (labels == 0).sum())
    )
    if (
        candidate_splits
        and labels.min() != labels.max()
        and depth != rules.settings.max_depth
    ):
        *_, train_right, test_right = min(candidate_splits)
        for branch, (train_mask, test_mask) in enumerate(
            [(~train_right, ~test_right), (train_right, test_right)], 1
        ):
            probs[test_mask] = compute_reference_leaf_probabilities(
                rules,
                x_train[train_mask],
                labels[train_mask],
                x_test[test_mask],
                derive_seeds(seed, branch),
                depth + 1,
            )
    return probs


@pytest.mark.parametrize(
    "learner, limits",
    [
        (ExtraTrees(6), {}),
        (
            ExtraTrees(6),
            {
                "_STEM_ROWS": 220,
                "_PLOT_ROWS": 300,
                "_STEMS_PER_GROVE": 5,
                "_PAIRS_AT_ONCE": 200,
            },
        ),
        (ExtraTrees(3, max_depth=1), {"_STEM_ROWS": 1}),
    ],
    ids=["in plots alone", "in crowns, plots and groves", "in crowns alone"],
)
def test_reloaded_model_matches_reference_regardless_of_partitioning(
    spark, tmp_path, monkeypatch, learner, limits
):
    rng = np.random.default_rng(3)
    numeric_features = rng.normal(size=(900, 6)).astype(np.float32)
    slots = rng.choice([-1, 6, 7, 8], (900, 1))
    labels = (
        numeric_features[:, 0] + (slots[:, 0] == 7) + rng.normal(size=900) > 1
    ).astype(int)
    # A third of the rows share one feature vector but have mixed labels.
    numeric_features[::3], slots[::3] = numeric_features[0], slots[0]
    points_df = create_local_df(
        spark,
        zip(
            map(str, range(900)),
            labels.tolist(),
            numeric_features.tolist(),
            slots.tolist(),
        ),
        SCHEMA,
    )
    rules = Rules(learner, 6, np.array([0, 1, 2, 3, 4, 5, 6, 6, 6]), 2.0)
    store = Store(spark, tmp_path)
    for name, value in limits.items():
        monkeypatch.setattr(extra_trees, name, value)
    Woodland.fit(
        points_df.filter("int(order_id) < 300"),
        rules,
        300,
        int(labels[:300].sum()),
        seed=5,
    ).save(store, "trees")
    actual = collect_by_key(
        Woodland.load(store, "trees").score(points_df, "probability")
    )

    dense_features = np.hstack([numeric_features, slots == [6, 7, 8]]).astype(float)
    tree_seeds = derive_seeds(
        derive_seeds(np.array([5], np.uint64), 1), 1 + np.arange(learner.tree_count)
    )
    expected = np.mean(
        [
            compute_reference_leaf_probabilities(
                rules, dense_features[:300], labels[:300], dense_features, seed
            )
            for seed in tree_seeds[:, None]
        ],
        axis=0,
    )
    assert [actual[str(i)]["probability"] for i in range(900)] == pytest.approx(
        expected, abs=1e-9
    )
