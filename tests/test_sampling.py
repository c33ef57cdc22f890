import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from backhaul.operators import splits
from backhaul.operators.inverted_lists import Points, find_nearest_neighbours
from backhaul.operators.neighbour_index import (
    IvfSearchConfig,
    NeighbourIndex,
    close_neighbours,
)
from backhaul.operators.neighbours import nearest_neighbours
from backhaul.operators.resampling import oversample_kept_orders, smote_oversample
from backhaul.plans.history.audits import audit_customer_sample
from backhaul.runtime import create_local_df
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history
from tests.odd_shop import RESELLER_ID, make_edge_case_tables
from tests.support import collect_by_key, collect_records, make_table_df

HISTORY_BY_ORDER_ID = {
    row["order_id"]: row for row in make_edge_case_tables()["order_history"]
}


@pytest.mark.parametrize("size", [1, 7, 3_000_000])
def test_fold_sizes_differ_by_at_most_one_row(spark, size):
    orders_df = spark.range(size).selectExpr(
        "string(id) AS order_id", "0 AS is_returned"
    )
    fold_sizes = dict(
        splits.with_stratified_split(orders_df, dict.fromkeys("abcde", 1))
        .groupBy("dataset_split")
        .count()
        .collect()
    )

    assert sum(fold_sizes.values()) == size
    assert all(
        fold_sizes.get(fold, 0) in (size // 5, math.ceil(size / 5)) for fold in "abcde"
    )


def test_split_depends_on_seed_but_not_row_order(spark, odd_shop):
    orders_df = read_history(spark, odd_shop).select("order_id", "is_returned")
    baseline = collect_by_key(
        splits.with_stratified_split(orders_df, splits.SPLIT_80_20)
    )

    assert baseline == collect_by_key(
        splits.with_stratified_split(orders_df.repartition(5), splits.SPLIT_80_20)
    )
    assert baseline != collect_by_key(
        splits.with_stratified_split(orders_df, splits.SPLIT_80_20, seed=1)
    )


def test_neighbours_match_brute_force_across_cells_and_with_duplicate_points(
    spark, crowded
):
    points = np.random.default_rng(3).normal(size=(900, 3)).round(1)
    points[:300] = points[0]
    points_df = create_local_df(
        spark,
        [(str(n), *point) for n, point in enumerate(points.tolist())],
        "order_id string, a double, b double, c double",
    )
    actual = collect_by_key(
        nearest_neighbours(points_df, "abc", count=5, rows=len(points))
    )

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    for n in range(len(points)):
        neighbours = [
            int(neighbour_id) for neighbour_id in actual[str(n)]["neighbours"]
        ]
        assert len(set(neighbours)) == 5
        assert distances[n, neighbours] == pytest.approx(
            np.sort(distances[n])[:5], abs=1e-7
        )


@pytest.mark.parametrize(
    "labels, added",
    [([0, 0, 0, 1], 0), ([0, 0, 1, 1], 0), ([0, 0], 0), ([0, 0, 1, 1, 1, 1, 1], 3)],
)
def test_smote_handles_tiny_classes(spark, labels, added):
    rows = [(str(n), label, [float(n)]) for n, label in enumerate(labels)]
    synthetic = collect_records(
        smote_oversample(
            create_local_df(
                spark, rows, "order_id string, is_returned int, point array<double>"
            ),
            partial(nearest_neighbours, coordinates=["point[0]"]),
        )
    )

    assert [row["is_returned"] for row in synthetic] == [0] * added
    assert all({row["base_id"], row["neighbour_id"]} == {"0", "1"} for row in synthetic)


def test_oversampling_is_independent_of_partitioning(spark, odd_shop, request):
    orders_df = read_history(spark, odd_shop)
    baseline = collect_by_key(oversample_kept_orders(orders_df))
    request.getfixturevalue("crowded")

    assert collect_by_key(oversample_kept_orders(orders_df.repartition(3))) == baseline


def test_oversampling_adds_no_rows_when_all_orders_are_returned(spark):
    assert (
        oversample_kept_orders(
            make_table_df(spark, "order_history", [{"order_id": "a", "is_returned": 1}])
        ).count()
        == 1
    )


def test_audit_sample_selects_top_volume_then_mixed_outcome_customers(
    spark, odd_shop, tmp_path
):
    sample = [
        row
        for _, row in sorted(
            collect_by_key(
                audit_customer_sample(spark, odd_shop, tmp_path), "pick_no"
            ).items()
        )
    ]
    order_counts = Counter(row["customer_id"] for row in HISTORY_BY_ORDER_ID.values())
    sample_counts = Counter(
        row["customer_id"]
        for row in collect_records(Store(spark, tmp_path).read("sample_orders"))
    )

    assert [row["reason"] for row in sample] == ["top_volume"] * 5 + [
        "mixed_sample"
    ] * 10
    assert sample[0]["customer_id"] == RESELLER_ID
    assert [row["total_orders"] for row in sample[:5]] == [
        count for _, count in order_counts.most_common(5)
    ]
    assert all(0 < row["return_count"] < row["total_orders"] for row in sample[5:])
    assert (
        sample_counts
        == {row["customer_id"]: min(12, row["total_orders"]) for row in sample}
        and len(sample_counts) == 15
    )


@pytest.mark.parametrize("run_rows, slack", [(600, 1 + 1e-9), (75, 1.08)])
def test_high_dimensional_ann_distances_are_within_tolerance_of_exact(
    spark, run_rows, slack
):
    rng = np.random.default_rng(0)
    features = rng.standard_normal((600, 20))
    slots = rng.choice([-1, 20, 21, 22], (600, 1))
    rows = zip(map(str, range(600)), features.tolist(), slots.tolist())
    points_df = create_local_df(
        spark, rows, "order_id string, point array<double>, slots array<int>"
    )
    config = IvfSearchConfig(tile_rows=run_rows)
    actual = {
        int(row["order_id"]): row["neighbours"]
        for row in collect_records(close_neighbours(points_df, 5, 600, config))
    }

    vectors = np.hstack([features, slots == [20, 21, 22]])
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        np.full(600, np.inf)
    )
    distance_sums = [
        distances[row, list(map(int, set(actual[row])))].sum() for row in range(600)
    ]
    assert (
        1 - 1e-9
        <= np.mean(distance_sums / np.sort(distances)[:, :5].sum(axis=1))
        <= slack
    )


@pytest.mark.parametrize(
    "size, run_rows, texts", [(400, 50, 2), (400, 400, 2), (400, 150, 0), (4, 1, 2)]
)
def test_high_dimensional_neighbours_match_brute_force_for_any_tile_size(
    spark, size, run_rows, texts
):
    rng = np.random.default_rng(1)
    ids = [f"{i:03}" for i in range(size)]
    features = rng.standard_normal((size, 20))
    categories = rng.integers(-1, 30, (size, texts))
    slots = np.where(categories < 0, -1, 20 + 30 * np.arange(texts) + categories)
    # Make every tenth point identical to force tie-breaking by ID.
    features[::10], slots[::10] = features[0], slots[0]
    rows = zip(ids, features.tolist(), slots.tolist())
    points_df = create_local_df(
        spark, rows, "order_id string, point array<double>, slots array<int>"
    )
    config = IvfSearchConfig(tile_rows=run_rows)
    actual = {
        key: row["neighbours"]
        for key, row in collect_by_key(
            close_neighbours(points_df, 5, size, config)
        ).items()
    }

    vectors = np.hstack(
        [features, (slots[:, :, None] == np.arange(20, 80)).any(axis=1)]
    )
    ranked = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort(
        axis=1, kind="stable"
    )
    assert actual == {
        ids[row]: [ids[other] for other in ranked[row] if other != row][:5]
        for row in range(size)
    }


def make_points_df(spark, features: np.ndarray):
    rows = [(str(i), point, []) for i, point in enumerate(features.tolist())]
    return create_local_df(
        spark, rows, "order_id string, point array<double>, slots array<int>"
    )


def test_index_increases_probes_to_reach_90_percent_recall_on_unclustered_data(spark):
    features = np.random.default_rng(0).standard_normal((4_000, 20))
    points_df = make_points_df(spark, features)
    index = NeighbourIndex.fit(points_df, 5, 4_000, IvfSearchConfig(least_visits=1))
    actual = collect_by_key(index.search(points_df, 5, 4_000))

    expected = (np.square(features).sum(axis=1) - 2 * features @ features.T).argsort(
        axis=1
    )[:, 1:6]
    recall = np.mean(
        [
            np.isin(expected[row], list(map(int, actual[str(row)]["neighbours"])))
            for row in range(4_000)
        ]
    )
    assert 1 < index.visits < len(index.centres)
    assert 0.9 <= recall == pytest.approx(index.recall, abs=0.025)


def test_shuffle_size_scales_linearly_with_point_count(spark):
    rng = np.random.default_rng(0)
    features = rng.standard_normal((16_000, 6)) @ rng.standard_normal((6, 30))

    def count_shuffled_rows(size: int) -> int:
        points_df = make_points_df(spark, features[:size])
        return NeighbourIndex.fit(points_df, 5, size).tiles(points_df).count()

    assert count_shuffled_rows(16_000) == 4 * count_shuffled_rows(4_000) == 7 * 16_000


@pytest.mark.parametrize("far_out", [3.0, 1e8, 1e25])
def test_tile_search_prunes_candidates_and_resolves_near_ties(far_out, monkeypatch):
    features = np.random.default_rng(2).standard_normal((4_001, 12))
    # Twenty points differ by less than float32 precision, and one may be an extreme outlier.
    features[:20], features[-1, 0] = features[0] + 1e-9 * features[20:40], far_out
    candidates = Points(np.arange(4_001), features, np.zeros((4_001, 0), int))
    queries = Points(*(array[:300] for array in candidates))
    sort_sizes = []
    for name in ("partition", "lexsort"):

        def sort_spy(values, *args, original_sort=getattr(np, name), **kwargs):
            sort_sizes.append(np.size(values))
            return original_sort(values, *args, **kwargs)

        monkeypatch.setattr(np, name, sort_spy)
    actual = [
        indexes.tolist()
        for indexes, _ in find_nearest_neighbours(queries, candidates, 6)
    ]

    distances = np.square(features[:300, None] - features).sum(axis=2)
    assert actual == distances.argsort(axis=1, kind="stable")[:, :6].tolist()
    assert sum(sort_sizes) < distances.size / 10
