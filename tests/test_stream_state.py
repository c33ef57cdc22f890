"""Test stateful streams: customer history by period and watermarked weekly event windows."""

import random
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from backhaul.catalog import get_reference_sql
from backhaul.sources.store import Store
from backhaul.streaming.customers import stream_customer_history
from backhaul.streaming.events import stream_closed_event_windows
from backhaul.streaming.keyed_history import stream_stateful_customer_history
from backhaul.streaming.period_ledger import ENTRY_SCHEMA, PeriodLedger
from backhaul.streaming.tables import StreamTable
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    settings,
    write_table,
)

MONDAY = datetime(2024, 3, 4)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        yield


def inject_batch_failure(monkeypatch, failing_batch_id: int, run_stream) -> None:
    original_write = StreamTable.write

    def write_then_fail(table, batch_id, df):
        original_write(table, batch_id, df)
        if batch_id == failing_batch_id:
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(StreamTable, "write", write_then_fail)
        run_stream()


def test_weekly_windows_close_once_and_late_events_are_stored_separately_and_counted(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    microsecond_in_days = 1 / 86_400e6

    def write_events(file_index: int, *days_and_users: tuple) -> None:
        rows = [
            {
                "event_id": 1,
                "ts": day_offset and MONDAY + timedelta(day_offset),
                "user_id": user_id,
                "event_type": "purchase",
            }
            for day_offset, user_id in days_and_users
        ]
        write_table(
            spark, tmp_path / "events.parquet" / f"{file_index}.parquet", "events", rows
        )

    def run_and_verify_stream() -> dict:
        actual = collect_records(
            stream_closed_event_windows(
                spark, str(tmp_path), output_dir, files_per_batch=1
            )
        )
        expected = run_sql(
            get_reference_sql(stream_closed_event_windows), str(tmp_path)
        )
        assert_same_rows([row | {"late_count": 0} for row in actual], expected)
        return {
            (r["user_id"], (r["window_start"] - MONDAY).days): (
                r["event_count"],
                r["late_count"],
            )
            for r in actual
        }

    write_events(
        0,
        (1, 1),
        (1, 1),
        (7 - microsecond_in_days, 2),
        (8 - microsecond_in_days, 1),
        (None, 1),
        (99, None),
        (-20_000, 3),
    )
    assert run_and_verify_stream() == {(3, -20_006): (1, 0)}
    # File 1 advances the watermark to the end of the weekly window, but the window only closes with file 2.
    write_events(1, (8, 1))
    write_events(2, (2, 1))
    write_events(3, (3, 1), (3, 4), (7, 1))
    inject_batch_failure(monkeypatch, 4, run_and_verify_stream)
    assert run_and_verify_stream() == {
        (3, -20_006): (1, 0),
        (1, 0): (4, 1),
        (2, 0): (1, 0),
        (4, 0): (1, 1),
    }

    store = Store(spark, output_dir / "event_windows")
    assert sorted(
        row["user_id"]
        for row in collect_records(StreamTable(store, "closed_windows").read())
    ) == [1, 2, 3]
    assert sorted(
        row["user_id"]
        for row in collect_records(StreamTable(store, "late_events").read())
    ) == [1, 4]
    assert spark.read.format("statestore").load(f"{store.root}/progress").count() == 1


@pytest.mark.parametrize(
    "stream, table, columns",
    [
        (stream_closed_event_windows, "events", 6),
        (stream_stateful_customer_history, "shop_orders", 7),
    ],
)
def test_stream_without_input_files_returns_empty_dataframe(
    spark, tmp_path, stream, table, columns
):
    (tmp_path / f"{table}.parquet").mkdir()
    result_df = stream(spark, str(tmp_path))
    assert result_df.isEmpty() and len(result_df.columns) == columns


def test_period_ledger_emits_row_objects_for_late_order():
    state, ledger, key = (
        Mock(get=lambda: [(20, "b", 0, "#p")]),
        PeriodLedger(),
        ("c", True, 0),
    )
    ledger.init(Mock(getListState=lambda *_: state))
    late_order = Row(moment=10, order_id="a", returned=1, product="#p")

    assert [
        entry.asDict()
        for entry in ledger.handleInputRows(key, iter([late_order, late_order]), None)
    ] == [
        dict(zip(ENTRY_SCHEMA, (*key, 10, "a", 1, "#p", 0, 0, 0, False))),
        dict(zip(ENTRY_SCHEMA, (*key, 20, "b", 0, "#p", 1, 1, 10, True))),
    ]
    state.appendList.assert_called_once_with([tuple(late_order)])
