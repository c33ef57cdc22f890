"""Shared test helpers."""

import math
import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from backhaul.operators.skew import MIN_SLICE_ROWS
from backhaul.runtime import build_session, create_local_df
from backhaul.sources.schemas import TABLE_SCHEMAS, to_ddl

# Session config that forces even small test tables through the code paths for large, skewed tables.
SKEW_CONF = {MIN_SLICE_ROWS: 20, "spark.sql.autoBroadcastJoinThreshold": -1}

# Spark always prunes buckets, but the query plan only shows the pruning if the bucketed scan stays enabled.
FORCE_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


def create_local_session(checkpoint_dir: str) -> SparkSession:
    """Create a small local SparkSession that writes checkpoints to ``checkpoint_dir``."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": checkpoint_dir,
    }
    spark = build_session("backhaul-tests", "local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Temporarily override the session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_table_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return create_local_df(
        spark,
        [[row.get(column) for column in TABLE_SCHEMAS[name]] for row in rows],
        to_ddl(TABLE_SCHEMAS[name]),
    )


def write_table(spark: SparkSession, path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file with the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_table_df(spark, name, rows).toArrow(), path)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "order_id") -> dict:
    """Collect rows into a dictionary indexed by the ``key`` column, which must be unique."""
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match on the expected columns, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not expected:
        return
    columns = list(expected[0])
    non_float_columns = [
        name
        for name in columns
        if not any(isinstance(row[name], float) for row in actual + expected)
    ]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: [str(row[name]) for name in non_float_columns]
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"(found, expected) {mismatches} in {list(expected_row.values())[:3]}"


def compute_pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.array(labels)
    scores = np.array(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


class ConcurrentJobRunner:
    """Runs a test module's selected jobs in a thread pool. A job's exception is re-raised in that job's test."""

    def __init__(self, run_job: Callable[[str], object], names: Iterable[str]):
        with ThreadPoolExecutor(4) as pool:
            self._outcomes = {
                name: pool.submit(run_job, name) for name in dict.fromkeys(names)
            }

    def __getitem__(self, name: str):
        return self._outcomes[name].result()


def get_selected_jobs(request, fixture_name: str) -> list[str]:
    """Return the ``job`` parameter of each selected test that uses the given fixture."""
    return [
        item.callspec.params["job"]
        for item in request.session.items
        if fixture_name in item.fixturenames
    ]
