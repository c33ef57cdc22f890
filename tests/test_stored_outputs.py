"""Test the auxiliary outputs that jobs persist against hand-computed values for synthetic rows."""

import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from backhaul.catalog import discover_jobs
from backhaul.functions import measures
from backhaul.plans.features.feature_store import snapshot_name
from backhaul.runtime import create_local_df
from backhaul.sources.store import Store
from tests.support import collect_records, write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, tables: dict[str, list[dict]], **options) -> Store:
        for table_name, rows in tables.items():
            write_table(spark, tmp_path / f"{table_name}.parquet", table_name, rows)
        discover_jobs()[job_name](spark, str(tmp_path), tmp_path / "out", **options)
        return Store(spark, tmp_path / "out")

    return run_job


def read_csv_rows(store: Store, name: str) -> list[dict]:
    files = Path(store.location(name)).glob("*.csv")
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines(keepends=True))
    ]


def order(order_number: int, is_returned: int, **overrides) -> dict:
    order_date = datetime(2025, 1, 1 + order_number % 28)
    return {
        "order_id": str(order_number),
        "customer_id": "c",
        "order_date": order_date,
        "is_returned": is_returned,
    } | overrides


def test_history_audit_writes_customer_aggregates_and_verdict(run):
    stored_history = [(1, 0, 0.0), (0, 1, 0.75), (0, 5, 0.5), (1, None, None)]
    rows = [
        order(i, label, hist_order_count=count, hist_return_rate=rate)
        for i, (label, count, rate) in enumerate(stored_history)
    ]
    store = run("audit_stored_history", {"order_history": rows})

    assert collect_records(store.read("customer_checks")) == [
        {
            "customer_id": "c",
            "orders_checked": 4,
            "return_count": 2,
            "final_rate": 0.5,
            "largest_rate_error": 0.25,
        }
    ]
    assert store.read_document("verdict") == {
        "orders_checked": 4,
        "count_mismatches": 1,
        "rate_mismatches": 1,
        "unverifiable": 1,
        "all_counts_match": False,
        "all_rates_match": False,
    }


def test_release_checklist_flags_features_needing_review(run):
    stage_features = [
        ("engineered", "age"),
        ("used", "age"),
        ("used", "refund_amount"),
        ("used", "hist_order_count_30d"),
    ]
    rows = [
        {"model_version": "m", "stage": stage, "feature": feature}
        for stage, feature in stage_features
    ]
    checks = collect_records(
        run("feature_inventory_by_version", {"feature_lists": rows}).read(
            "release_checklist"
        )
    )

    assert {row["check"]: (row["status"], row["evidence"]) for row in checks} == {
        "has_feature_table": ("complete", "1 engineered columns"),
        "has_inputs": ("complete", "3 inputs"),
        "uses_rolling_history": ("complete", "1 rolling inputs"),
        "no_outcome_columns": ("needs_review", "refund_amount"),
        "no_post_delivery_columns": ("complete", "none used"),
        "no_identifiers": ("complete", "none used"),
    }


def test_exported_predictions_and_summary_use_default_and_optimal_thresholds(run):
    scores = [
        ("validation", 0, 0.2),
        ("validation", 1, 0.3),
        ("test", 1, 0.4),
        ("test", 0, 0.25),
        ("test", 0, 0.1),
    ]
    rows = [
        {
            "order_id": str(i),
            "model_version": "m",
            "dataset_split": split,
            "y_true": label,
            "probability": probability,
        }
        for i, (split, label, probability) in enumerate(scores)
    ]
    history = [order(2, 1, category='ผ้า, "new"')]
    store = run(
        "export_test_predictions", {"model_scores": rows, "order_history": history}
    )
    summary_df = store.read("metric_summary").select(
        "scenario", "threshold_pct", *measures.CONFUSION_COUNTS, "cost"
    )
    csv_rows = read_csv_rows(store, "predictions_csv")

    assert sorted(map(tuple, summary_df.collect())) == [
        ("default", 50, 0, 0, 1, 2, 150),
        ("optimal", 21, 1, 1, 0, 1, 50),
    ]
    assert sorted(
        (row["order_id"], row["result_optimal"][:2], row["feature_category"])
        for row in csv_rows
    ) == [("2", "TP", 'ผ้า, "new"'), ("3", "FP", ""), ("4", "TN", "")]


def test_feature_snapshot_is_overwritten_only_for_same_as_of_time(run):
    for amount, as_of in [(1, None), (2, "2025-01-02"), (3, "2025-01-02")]:
        rows = [
            order(i, 1, total_amount=Decimal(amount), return_date=datetime(2025, 1, 2))
            for i in range(2)
        ]
        store = run(
            "publish_rolling_feature_store", {"order_history": rows}, as_of=as_of
        )

    def read_snapshot_features(day: int) -> tuple:
        (row,) = collect_records(store.read(snapshot_name(datetime(2025, 1, day))))
        return (
            row["hist_order_count_30d"],
            row["hist_return_count_30d"],
            row["hist_spend_sum_30d"],
        )

    assert (read_snapshot_features(2), read_snapshot_features(3)) == (
        (1, 0, 3),
        (2, 2, 2),
    )


@pytest.mark.parametrize(
    "scale, letters",
    [
        (measures.RELEASE_RATINGS, "A B B C C D"),
        (measures.FINAL_RATINGS, "A B+ B C C D"),
        (measures.BENCHMARK_RATINGS, "A A C B D E"),
        (measures.ACCURACY_RATINGS, "A A C B D E"),
        (measures.COST_RATINGS, "A+ B C B D E"),
    ],
)
def test_rating_scales_at_boundary_values(spark, scale, letters):
    metrics = [
        (0.90, 0.60, 0.60, 15_000),
        (0.80, 0.60, 0.60, 30_000),
        (0.65, 0.48, 0.55, 0),
        (0.70, 0.50, 0.50, 0),
        (0.60, 0.42, 0.0, 0),
        (0.59, 1.0, 1.0, 0),
    ]
    metrics_df = create_local_df(
        spark, metrics, "accuracy double, f1 double, recall double, cost long"
    )
    assert [
        row[0] for row in metrics_df.selectExpr(measures.rating(scale)).collect()
    ] == letters.split()
