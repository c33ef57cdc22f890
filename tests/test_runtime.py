"""Tests for Spark configuration defaults scoped to a context manager."""

import pytest
from pyspark.sql import DataFrameWriter

from backhaul.runtime import CODEGEN_SETTINGS, checkpoint, defaulting, session_with
from backhaul.sources.store import Store
from tests.support import settings

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_PER_FILE = "spark.sql.files.maxRecordsPerFile"


def test_defaults_do_not_override_session_conf_and_are_reverted_on_error(spark):
    with settings(spark, {ROWS_PER_FILE: 5}):
        original_conf = spark.conf.getAll
        with pytest.raises(KeyError), defaulting(
            spark, {ROWS_PER_BATCH: "7", ROWS_PER_FILE: "9"}
        ):
            assert (spark.conf.get(ROWS_PER_BATCH), spark.conf.get(ROWS_PER_FILE)) == (
                "7",
                "5",
            )
            raise KeyError

        assert spark.conf.getAll == original_conf


def test_conf_is_restored_when_contexts_exit_in_entry_order(spark):
    original_conf = spark.conf.getAll
    contexts = [defaulting(spark, {ROWS_PER_BATCH: "7"}) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)

    assert spark.conf.getAll == original_conf


def test_default_applies_until_last_overlapping_context_exits(spark):
    first_context = defaulting(spark, {ROWS_PER_BATCH: "7"})
    first_context.__enter__()
    with defaulting(spark, {ROWS_PER_BATCH: "7"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(ROWS_PER_BATCH) == "7"

    assert spark.conf.get(ROWS_PER_BATCH, None) is None


def test_writes_apply_codegen_method_limit_in_unconfigured_session(
    spark, tmp_path, monkeypatch
):
    (limit_key,), session, observed_limits, original_write = (
        CODEGEN_SETTINGS,
        session_with(spark, {}),
        [],
        DataFrameWriter.parquet,
    )
    session.conf.unset(limit_key)

    def write_spy(*args, **kwargs):
        observed_limits.append(session.conf.get(limit_key))
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    Store(session, tmp_path).write("numbers", checkpoint(session.range(3)))
    assert (
        observed_limits == ["8000", "8000"]
        and session.conf.get(limit_key, None) is None
    )
