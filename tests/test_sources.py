from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from backhaul.plans.warehouse import loading, order_history
from backhaul.runtime import (
    checkpoint,
    checkpoint_folder,
    checkpoint_in_order,
    shared_folder,
)
from backhaul.sources import jdbc
from backhaul.sources.csv_files import read_delivered_csv, read_exported_csv
from backhaul.sources.schemas import ORDER_HISTORY_SCHEMA, SHOP_SCHEMAS, TABLE_SCHEMAS
from backhaul.sources.store import Store
from backhaul.sources.tables import read_history, read_table
from tests.odd_shop import make_edge_case_tables
from tests.support import collect_by_key, make_table_df


def test_write_replaces_table_only_on_success(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id"),
        )
    assert store.read("numbers").count() == 3

    store.write("numbers", store.read("numbers").filter("id > 0"))
    assert store.read("numbers").count() == 2


def test_documents_round_trip_and_missing_table_raises(spark, tmp_path):
    store = Store(spark, tmp_path / "with space")
    store.write_document("summary", {"name": "ลูกค้า", "values": [1, 0.1]})

    assert store.read_document("summary") == {"name": "ลูกค้า", "values": [1, 0.1]}
    with pytest.raises(FileNotFoundError):
        store.read("absent")


def test_store_rejects_output_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, tmp_path / "run[1]")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that commonly break CSV parsing.
    edge_cases = [
        '"',
        '""',
        "\\",
        'a\\"b',
        "\r",
        "a\rb",
        "\n",
        "a\r\n",
        " ",
        "\t",
        ",",
        "#x",
        "null",
        "﻿x",
        "\x00",
        "z" * 70_000,
    ]
    rows = make_edge_case_tables()["order_history"] + [
        {"order_id": text, "shap_values": text} for text in edge_cases
    ]
    df = make_table_df(spark, "order_history", rows)
    export_dir = Store(spark, tmp_path).write_csv("export", df)

    assert collect_by_key(
        read_exported_csv(spark, export_dir, ORDER_HISTORY_SCHEMA)
    ) == collect_by_key(df.replace("", None))


@pytest.mark.parametrize("mark, line_end", [("", "\n"), ("﻿", "\r\n")])
def test_ingestion_tolerates_byte_order_marks_and_malformed_values(
    spark, tmp_path, mark, line_end
):
    # Synthetic rows: one valid, one with unparseable values, one truncated.
    records = [
        {
            "line_no": "1",
            "order_date": " 2023-05-01",
            "total_amount": "12.50",
            "is_fragile": "YES",
            "is_returned": "1.0",
        },
        {
            "line_no": "2",
            "order_date": "2023-02-30",
            "total_amount": '"1,250.00"',
            "return_date": "Not Returned",
        },
    ]
    header = list(TABLE_SCHEMAS["order_export"])
    lines = [
        ",".join(header),
        *(",".join(record.get(name, "") for name in header) for record in records),
        "3,O3",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders.csv").write_bytes(
        (mark + line_end.join(lines) + line_end).encode()
    )
    actual = collect_by_key(
        loading.ingest_order_files(spark, str(tmp_path / "in"), tmp_path / "out"),
        "line_no",
    )

    columns = (
        "order_id",
        "order_date",
        "total_amount",
        "is_fragile",
        "is_returned",
        "bad_cells",
    )
    assert {
        line_no: [row[name] for name in columns] for line_no, row in actual.items()
    } == {
        1: [None, datetime(2023, 5, 1), 12.5, 1, 1, 0],
        2: [None, None, None, 0, 0, 2],
        3: ["O3", None, None, 0, 0, 0],
    }


def test_table_load_is_idempotent_and_preserves_schemas(spark, odd_shop, tmp_path):
    for _ in range(2):
        loading.load_shop_tables(spark, odd_shop, tmp_path)

    for name, schema in SHOP_SCHEMAS.items():
        stored_df = Store(spark, tmp_path).read(name)
        assert dict(stored_df.dtypes) == schema
        assert stored_df.count() == read_table(spark, odd_shop, name).count()


def test_order_history_is_written_to_parquet_and_csv_with_full_schema(
    spark, odd_shop, tmp_path
):
    order_history.build_order_history(spark, odd_shop, tmp_path)
    store = Store(spark, tmp_path)
    history_df = store.read("order_history")

    assert history_df.dtypes == list(ORDER_HISTORY_SCHEMA.items())
    assert collect_by_key(
        read_exported_csv(
            spark, store.location("order_history_csv"), ORDER_HISTORY_SCHEMA
        )
    ) == collect_by_key(history_df.replace("", None))


def test_order_history_upsert_is_idempotent(spark, odd_shop, tmp_path):
    input_mtimes = {path: path.stat().st_mtime_ns for path in Path(odd_shop).iterdir()}
    runs = []
    for _ in range(2):
        result = collect_by_key(
            order_history.upsert_order_history(spark, odd_shop, tmp_path)
        )
        runs.append(
            (result, collect_by_key(Store(spark, tmp_path).read("order_history")))
        )

    assert runs[0] == runs[1]
    assert Store(spark, tmp_path).read("order_history").dtypes == list(
        ORDER_HISTORY_SCHEMA.items()
    )
    assert input_mtimes == {
        path: path.stat().st_mtime_ns for path in Path(odd_shop).iterdir()
    }


def test_jdbc_reads_are_partitioned_and_cast_to_declared_schema(spark, odd_shop):
    class StubReader:
        given = {}

        def format(self, _):
            return self

        def options(self, **options):
            self.given |= options
            return self

        def load(self):
            return read_history(spark, odd_shop).selectExpr(
                *(f"string({name}) AS {name}" for name in ORDER_HISTORY_SCHEMA)
            )

    # The JDBC URL is a placeholder; no connection is opened.
    reader = StubReader()
    partition_spec = ("order_date", "2024-01-01", "2026-01-01")
    df = jdbc.read_database_table(
        SimpleNamespace(read=reader),
        {"url": "jdbc:none"},
        "orders",
        "order_history",
        partition_spec,
    )

    assert df.dtypes == list(ORDER_HISTORY_SCHEMA.items())
    assert (
        reader.given["url"],
        reader.given["partitionColumn"],
        reader.given["numPartitions"],
    ) == ("jdbc:none", "order_date", 8)


@pytest.mark.parametrize("mark", ["", "﻿"])
def test_delivered_csv_with_swapped_columns_is_rejected(spark, tmp_path, mark):
    schema = {"order_id": "string", "customer_id": "string", "quantity": "int"}
    (tmp_path / "right.csv").write_text(
        f"{mark}order_id,customer_id,quantity\nO1,ลูกค้า,many\n", "utf-8"
    )
    (tmp_path / "wrong.csv").write_text(
        f"{mark}customer_id,order_id,quantity\nC1,O1,2\n", "utf-8"
    )

    assert tuple(
        read_delivered_csv(spark, str(tmp_path / "right.csv"), schema).first()
    ) == ("O1", "ลูกค้า", None)
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_delivered_csv(spark, str(tmp_path / "wrong.csv"), schema).select(
            "order_id"
        ).collect()


def test_application_checkpoints_share_one_subdirectory(spark):
    checkpoint_in_order(spark.range(1))
    checkpoint_dir = Path(checkpoint_folder(spark).removeprefix("file:"))

    assert checkpoint_dir.parent == Path(shared_folder(spark)) and list(
        checkpoint_dir.glob("rdd-*")
    )
    assert all(
        str(checkpoint_dir) in file for file in checkpoint(spark.range(1)).inputFiles()
    )
