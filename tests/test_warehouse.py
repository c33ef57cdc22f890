from collections import Counter
from decimal import Decimal

import pytest

from backhaul.plans.warehouse.publishing import (
    PUBLISHED_TABLES,
    customer_orders,
    publish_named_warehouse,
    query_warehouse,
)
from backhaul.sources.schemas import TABLE_SCHEMAS
from backhaul.sources.store import Store
from backhaul.sources.warehouse import Warehouse
from tests.odd_shop import RESELLER_ID, make_edge_case_tables
from tests.support import (
    FORCE_BUCKETED_SCAN_CONF,
    collect_records,
    run_sql,
    settings,
    make_table_df,
)


@pytest.fixture(scope="module")
def published(spark, odd_shop, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    column_metadata = collect_records(
        publish_named_warehouse(spark, odd_shop, warehouse_dir, "shop")
    )
    return (
        Warehouse(Store(spark, warehouse_dir / "tables"), "shop"),
        column_metadata,
        warehouse_dir,
    )


def test_published_tables_match_source_and_report_column_metadata(
    spark, odd_shop, published
):
    for table_name in PUBLISHED_TABLES:
        source_rows = run_sql(f"FROM {table_name}", odd_shop)
        column_metadata = sorted(
            (row for row in published[1] if row["table_name"] == table_name),
            key=lambda row: row["ordinal"],
        )

        assert Counter(
            map(str, collect_records(spark.table(f"shop.{table_name}")))
        ) == Counter(map(str, source_rows))
        assert [tuple(row.values())[1:] for row in column_metadata] == [
            (
                column,
                ordinal,
                data_type,
                len(source_rows),
                sum(row[column] is None for row in source_rows),
            )
            for ordinal, (column, data_type) in enumerate(
                TABLE_SCHEMAS[table_name].items(), 1
            )
        ]


def test_customer_lookup_scans_single_bucket(spark, published, capsys):
    with settings(spark, FORCE_BUCKETED_SCAN_CONF):
        orders_df = customer_orders(published[0], RESELLER_ID)
        orders_df.explain()

    assert "SelectedBucketsCount: 1 out of 8" in capsys.readouterr().out
    assert orders_df.count() == sum(
        row["customer_id"] == RESELLER_ID
        for row in make_edge_case_tables()["order_history"]
    )
    assert customer_orders(published[0], "' OR '' = '").isEmpty()


def test_history_join_and_aggregation_by_customer_avoid_shuffle(
    published, crowded, capsys
):
    published[0].sql(
        "SELECT customer_id, count(*) FROM order_history JOIN shop_customers USING (customer_id) GROUP BY 1"
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_query_finds_unregistered_tables_in_warehouse_directory(spark, published):
    query = "SELECT count(*) FROM order_history WHERE total_amount > :least"
    (count,) = query_warehouse(
        spark, published[2], query, {"least": Decimal(10)}, "later"
    ).first()

    assert count == sum(
        (row["total_amount"] or 0) > 10
        for row in make_edge_case_tables()["order_history"]
    )
    assert spark.catalog.currentDatabase() == "default"


def test_table_is_replaced_only_after_successful_write(spark, tmp_path):
    warehouse = Warehouse(Store(spark, tmp_path), "replacing")
    spark.range(7).write.saveAsTable("replacing.couriers")
    warehouse.publish("couriers", spark.range(3), "id")
    failing_df = spark.range(9).selectExpr(
        "id", "IF(id = 8, raise_error('stopped on purpose'), 1) AS other"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        warehouse.publish("couriers", failing_df, "id")

    assert (
        warehouse.table("couriers").count() == warehouse.attach("couriers").count() == 3
    )
    warehouse.publish("couriers", make_table_df(spark, "couriers", []), "courier_id")
    assert dict(spark.table("replacing.couriers").dtypes) == TABLE_SCHEMAS["couriers"]
    assert spark.table("replacing.couriers").isEmpty()


def test_rejects_invalid_database_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="plain name"):
        Warehouse(Store(spark, tmp_path), "a; DROP DATABASE b")


def test_large_table_increases_write_parallelism_with_same_bucket_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "backhaul.sources.warehouse.estimated_bytes", lambda _: 256 << 20
    )
    warehouse = Warehouse(Store(spark, tmp_path), "large")
    published_df = warehouse.publish("numbers", spark.range(3_200), "id")
    rows_per_file_df = (
        published_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )

    assert "INTO 8 BUCKETS" in warehouse.store.read_document("numbers")["layout"]
    assert max(row["count"] for row in collect_records(rows_per_file_df)) < 200
    assert sorted(row["id"] for row in collect_records(published_df)) == list(
        range(3_200)
    )
