"""Tests for the corpus jobs on the sample tables."""

import pytest

from backhaul.catalog import get_reference_sql
from backhaul.llm import queries, rows
from backhaul.llm.tables import read_corpus_table
from backhaul.runtime import SMALL_BATCHES, session_with
from tests.support import (
    assert_same_rows,
    collect_records,
    run_sql,
    get_sample_data_dir,
)


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicate_documents,
        queries.repeated_passage_removal,
        queries.near_duplicate_embeddings,
    ],
)
def test_job_matches_reference_sql(spark, job):
    data_dir = get_sample_data_dir("sf0.001")
    assert_same_rows(
        collect_records(job(spark, data_dir)), run_sql(get_reference_sql(job), data_dir)
    )


def test_chat_sharding_and_mixing_plans_avoid_python_udfs_and_cross_joins(
    spark, capsys, monkeypatch
):
    data_dir = get_sample_data_dir("sf0.001")
    original_checkpoint = rows.checkpoint
    monkeypatch.setattr(
        rows, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    queries.chat_round_trip(
        read_corpus_table(spark, data_dir, "conversations")
    ).explain()
    queries.shard_manifest(spark, data_dir).explain()
    queries.mixture_usage(spark, data_dir).explain()
    plans = capsys.readouterr().out

    assert plans.count("Physical Plan") > 10
    assert not any(
        operator in plans
        for operator in ("Python", "Pandas", "Arrow", "RDD", "NestedLoop", "Cartesian")
    )


def test_text_jobs_leave_session_config_unchanged(spark):
    session = session_with(spark, {})
    for key in SMALL_BATCHES:
        session.conf.unset(key)
    original_conf = session.conf.getAll

    assert rows.checkpoint_and_release_shuffle(
        queries.secret_findings(session, get_sample_data_dir("sf0.001"))
    ).count()
    assert session.conf.getAll == original_conf
