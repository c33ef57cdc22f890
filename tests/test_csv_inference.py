import csv
from datetime import date, datetime

import pytest

from backhaul.functions.text import WHITESPACE
from backhaul.plans.warehouse.loading import load_csv_files
from backhaul.runtime import create_local_df
from backhaul.sources.csv_inference import (
    CELL_KINDS,
    collect_type_stats,
    cast_to_inferred_types,
)
from backhaul.sources.store import Store
from tests.support import collect_by_key, collect_records

CELLS_BY_TYPE = {
    "missing": [None, "", "  ", "nan", "None\t"],
    "boolean": ["true", "FALSE", " True"],
    "integer": ["0", "-007", "9223372036854775807", "-9223372036854775808"],
    "decimal": ["9223372036854775808", "2.0", "-1.5E-4", "1e+3"],
    "date": ["2024-02-29", "0001-01-01"],
    "time": ["2023-12-31 23:59:59"],
    "text": [
        "NaN",
        "yes",
        "+1",
        "1.",
        ".5",
        "1,250.00",
        "٣",
        "2023-02-29",
        "2023-1-5",
        "2023-01-05 24:00:00",
        "1\n2",
    ],
}


def write_files(directory, header, rows_per_file, **dialect):
    directory.mkdir()
    for i, rows in enumerate(rows_per_file):
        with open(
            directory / f"{i}.csv",
            "w",
            newline="",
            encoding=("utf-8-sig", "utf-8")[i % 2],
        ) as file:
            csv.writer(file, **dialect).writerows([header, *rows])
    return str(directory)


def test_classifies_each_cell_as_first_matching_type(spark):
    expected_types, cells = zip(
        *(
            (cell_type, cell)
            for cell_type, examples in CELLS_BY_TYPE.items()
            for cell in examples
        )
    )
    type_stats = collect_type_stats(
        create_local_df(
            spark, [cells], ", ".join(f"c{i} string" for i in range(len(cells)))
        )
    )
    assert [stats.cells for stats in type_stats] == [
        {cell_type: int(cell_type == expected) for cell_type in CELL_KINDS}
        for expected in expected_types
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_outlier_in_last_file_widens_column_type_without_data_loss(
    spark, tmp_path, quoting
):
    header = ["id", "unit.price", "day", "code", "flag", "born on", "gap", "note"]
    note = 'a "quoted",\nsecond line \\'
    regular_rows = [
        [i, i, "2024-05-01", i, "true", "1999-12-31", "nan", note] for i in range(300)
    ]
    outlier_row = [300, " 0.5 ", "2024-05-01 10:00:00", "12 pcs", "", "None", "", ""]
    input_dir = write_files(
        tmp_path / "in",
        header,
        [regular_rows[:200], regular_rows[200:299], [regular_rows[299], outlier_row]],
        quoting=quoting,
    )
    report = collect_records(load_csv_files(spark, input_dir, tmp_path / "out"))
    stored_df = Store(spark, tmp_path / "out").read("table")
    expected_types = [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
        "boolean",
        "date",
        "string",
        "string",
    ]

    assert (
        [(row["column_name"], row["inferred_type"]) for row in report]
        == stored_df.dtypes
        == list(zip(header, expected_types))
    )
    assert {
        sum(row[f"{cell_type}_cells"] for cell_type in CELL_KINDS) for row in report
    } == {301}
    rows_by_id = {
        key: list(row.values())[1:]
        for key, row in collect_by_key(stored_df, "id").items()
    }
    assert rows_by_id[7] == [
        7.0,
        datetime(2024, 5, 1),
        "7",
        True,
        date(1999, 12, 31),
        None,
        note,
    ]
    assert rows_by_id[300] == [
        0.5,
        datetime(2024, 5, 1, 10),
        "12 pcs",
        None,
        None,
        None,
        None,
    ]


def test_header_only_files_produce_empty_table_with_string_columns(spark, tmp_path):
    report = collect_records(
        load_csv_files(
            spark, write_files(tmp_path / "in", ["a", "b"], [[]]), tmp_path / "out"
        )
    )
    assert [
        (row["column_name"], row["inferred_type"], row["missing_cells"])
        for row in report
    ] == [
        ("a", "string", 0),
        ("b", "string", 0),
    ]


def test_trims_all_leading_and_trailing_whitespace_characters(spark):
    rows = [[cell] for char in WHITESPACE for cell in (f"{char}-7", f"-7{char}")]
    raw_df = create_local_df(spark, rows, "amount string")
    assert collect_records(
        cast_to_inferred_types(raw_df, collect_type_stats(raw_df))
    ) == [{"amount": -7}] * len(rows)


def test_skips_trimming_for_unpadded_columns(spark, monkeypatch):
    raw_df = create_local_df(spark, [["12", "two words"]], "amount string, note string")
    type_stats = collect_type_stats(raw_df)
    monkeypatch.setattr(
        "backhaul.sources.csv_inference.trimmed",
        lambda expr: f"string(raise_error({expr}))",
    )
    assert collect_records(cast_to_inferred_types(raw_df, type_stats)) == [
        {"amount": 12, "note": "two words"}
    ]
