"""Jobs that shuffle must return the same rows when Spark recomputes lost shuffle files."""

import threading
from collections import Counter
from contextlib import contextmanager

import pytest

import corpus_pipeline
from backhaul.llm import queries
from backhaul.llm.tables import read_corpus_table
from tests.support import (
    ConcurrentJobRunner,
    collect_records,
    get_sample_data_dir,
    get_selected_jobs,
)

JOBS = {
    "chat": lambda spark, data_dir: queries.chat_round_trip(
        read_corpus_table(spark, data_dir, "conversations")
    ),
    "shards": queries.shard_manifest,
    "passages": queries.repeated_passage_removal,
    "embeddings": queries.near_duplicate_embeddings,
    "pipeline": corpus_pipeline.run,
}


@contextmanager
def losing_shuffle_files(spark):
    """Simulate executor loss by unregistering all of the local executor's shuffle outputs once per Spark job."""
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and active_job_ids.isdisjoint(affected_job_ids):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(active_job_ids)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        thread.join()


def collect_job_rows(spark, job: str) -> Counter:
    """Run the job and return its rows as a multiset for order-independent comparison."""
    return Counter(
        map(repr, collect_records(JOBS[job](spark, get_sample_data_dir("sf0.001"))))
    )


@pytest.fixture(scope="module")
def undisturbed(request, spark):
    return ConcurrentJobRunner(
        lambda job: collect_job_rows(spark, job),
        get_selected_jobs(request, "undisturbed"),
    )


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_file_loss(spark, undisturbed, job):
    with losing_shuffle_files(spark) as affected_job_ids:
        actual = collect_job_rows(spark, job)

    assert affected_job_ids and actual and actual == undisturbed[job]
