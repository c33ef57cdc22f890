"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts or replays."""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from backhaul.runtime import create_local_df
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history
from backhaul.streaming import customers, orders
from backhaul.streaming.tables import OrderIndex, StreamTable
from tests.odd_shop import make_edge_case_tables
from tests.support import (
    FORCE_BUCKETED_SCAN_CONF,
    collect_by_key,
    collect_records,
    settings,
    write_table,
)


class OrderFeed:
    """A source directory that receives randomly ordered orders in three files, with duplicates across files."""

    def __init__(self, spark, source_dir: str, target_dir: Path):
        self.spark = spark
        self.folder = target_dir
        self.data_dir = str(target_dir)
        self.rows = make_edge_case_tables()["shop_orders"]
        random.Random(4).shuffle(self.rows)
        target_dir.mkdir()
        for table_path in Path(source_dir).iterdir():
            if table_path.stem != "shop_orders":
                (target_dir / table_path.name).symlink_to(table_path)

    def deliver(self, *file_indices: int) -> None:
        for file_index in file_indices:
            write_table(
                self.spark,
                self.folder / "shop_orders.parquet" / f"{file_index}.parquet",
                "shop_orders",
                self.rows[file_index::3],
            )


@pytest.fixture
def feed(spark, odd_shop, tmp_path):
    return OrderFeed(spark, odd_shop, tmp_path / "data")


def test_streaming_scores_match_batch_scores_across_runs(spark, feed, tmp_path):
    feed.deliver(0)
    initial_scores = collect_by_key(
        orders.stream_score_orders(spark, feed.data_dir, tmp_path / "out")
    )
    feed.deliver(1, 2)
    final_scores = collect_by_key(
        orders.stream_score_orders(spark, feed.data_dir, tmp_path / "out")
    )
    stored_df = StreamTable(
        Store(spark, tmp_path / "out" / "order_scores"), "scores"
    ).read()

    assert set(final_scores) == {row["order_id"] for row in feed.rows}
    assert all(
        row["scores_agree"] and 0 <= row["realtime_probability"] <= 1
        for row in final_scores.values()
    )
    assert all(final_scores[key] == row for key, row in initial_scores.items())
    assert {"threshold", "hist_return_rate_90d", "category"} <= set(stored_df.columns)


def test_upsert_removes_customer_whose_only_order_is_reassigned(spark, tmp_path):
    order = {
        "order_id": "1",
        "product_id": "p",
        "total_amount": Decimal(5),
        "is_returned": 1,
    }
    write_table(
        spark,
        tmp_path / "order_history.parquet",
        "order_history",
        [order | {"customer_id": "old"}],
    )
    write_table(
        spark,
        tmp_path / "shop_orders.parquet",
        "shop_orders",
        [order | {"customer_id": "new", "is_returned": None}],
    )
    actual = collect_records(
        customers.stream_feature_store_upsert(spark, str(tmp_path))
    )

    assert [
        (row["customer_id"], row["order_count"], row["return_count"]) for row in actual
    ] == [("new", 1, 0)]


def test_keyed_table_read_skips_batches_before_last_compaction(spark, tmp_path):
    table = StreamTable(Store(spark, tmp_path), "table", keys=["k"], fan_in=2)
    for batch_id, rows in [
        (1, [("a", 1), ("b", 1)]),
        (2, [("b", 9)]),
        (2, [("b", 2)]),
        (3, [("c", 3)]),
    ]:
        table.write(batch_id, create_local_df(spark, rows, "k string, v int"))

    assert {
        key: row["v"] for key, row in collect_by_key(table.read(), "k").items()
    } == {"a": 1, "b": 2, "c": 3}
    assert not any("batch-0000000001" in path for path in table.read().inputFiles())


def test_keyed_table_lookup_prunes_buckets_and_skips_later_batches(
    spark, tmp_path, capsys
):
    table = StreamTable(Store(spark, tmp_path), "table", keys=["k"], cluster_by="k")
    for batch_id in (1, 2, 3):
        table.write(
            batch_id,
            create_local_df(
                spark, [("a", batch_id), ("b", -batch_id)], "k string, v int"
            ),
        )
    result_df = table.near(spark.sql("SELECT 'a' AS k"), 2)
    result_df.explain("formatted")

    assert collect_records(result_df) == [{"k": "a", "v": 2}]
    assert "EqualTo(_bucket" in capsys.readouterr().out


def test_lookup_after_many_batches_reads_compacted_segments_and_prunes_buckets(
    spark, tmp_path
):
    table = StreamTable(
        Store(spark, tmp_path), "table", cluster_by="customer_id", fan_in=3
    )
    for batch_id in range(1, 14):
        table.write(
            batch_id,
            create_local_df(
                spark,
                [(batch_id, "a"), (-batch_id, "b")],
                "order_id int, customer_id string",
            ),
        )
    result_df = table.near(spark.sql("SELECT 'a' AS customer_id"), 13)

    assert sorted(row["order_id"] for row in collect_records(result_df)) == list(
        range(1, 14)
    )
    assert len({Path(path).parent for path in result_df.inputFiles()}) == 3


def test_history_index_is_reused_across_runs_until_source_files_change(
    spark, tmp_path, capsys
):
    def run_lookup(customer_ids: str | None = None):
        if customer_ids:
            rows = [
                {"order_id": str(i), "customer_id": customer_id}
                for i, customer_id in enumerate(customer_ids)
            ]
            write_table(
                spark, tmp_path / "order_history.parquet", "order_history", rows
            )
        index = OrderIndex(
            read_history(spark, tmp_path), "customer_id", Store(spark, tmp_path / "out")
        )
        result_df = index.near(spark.sql("SELECT 'a' AS customer_id"))
        with settings(spark, FORCE_BUCKETED_SCAN_CONF):
            result_df.explain()
        return result_df.count(), len(list((tmp_path / "out").glob("indexes/*/v*")))

    assert [run_lookup("abab"), run_lookup(), run_lookup("aaab")] == [
        (2, 1),
        (2, 1),
        (3, 2),
    ]
    assert capsys.readouterr().out.count("SelectedBucketsCount: 1 out of 8") == 3


def test_weekly_activity_deduplicates_orders_within_and_across_batches(spark, tmp_path):
    def make_order(order_number: int) -> dict:
        return {
            "order_id": str(order_number),
            "customer_id": "c",
            "order_date": datetime(2026, 1, 5),
            "is_returned": 1,
        }

    for file_index in range(2):
        rows = [make_order(0)] * 500 + [
            make_order(1 + 1000 * file_index + i) for i in range(1000)
        ]
        write_table(
            spark,
            tmp_path / "shop_orders.parquet" / f"{file_index}.parquet",
            "shop_orders",
            rows,
        )
    (weekly_totals,) = collect_records(
        customers.stream_weekly_activity(spark, str(tmp_path), files_per_batch=1)
    )
    assert (weekly_totals["order_count"], weekly_totals["return_count"]) == (2001, 2001)


@pytest.mark.parametrize(
    "stream, columns",
    [
        (customers.stream_customer_history, 7),
        (customers.stream_weekly_activity, 4),
        (orders.stream_feature_snapshots, 13),
    ],
)
def test_stream_without_input_files_returns_empty_dataframe(
    spark, feed, stream, columns
):
    (feed.folder / "shop_orders.parquet").mkdir()
    result_df = stream(spark, feed.data_dir)
    assert result_df.isEmpty() and len(result_df.columns) == columns
