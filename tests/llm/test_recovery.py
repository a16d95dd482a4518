"""Test that results are unchanged when shuffle files are lost mid-query, as on executor failure."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from fleetlake.llm import queries

# Spark aborts a stage after four failed attempts.
NUM_FAILURES = 3


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output up to ``NUM_FAILURES`` times per SQL execution."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_store = spark._jsparkSession.sharedState().statusStore()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()

    def inject_failures():
        seen_jobs, failures = set(), []
        while not stop_event.wait(0.01):
            new_jobs, execution = (
                set(status_tracker.getActiveJobsIds()) - seen_jobs,
                status_store.executionsCount(),
            )
            seen_jobs |= new_jobs
            if (
                any(job_id % 2 for job_id in new_jobs)
                and failures.count(execution) < NUM_FAILURES
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                failures.append(execution)
        return failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.language_model_scores,
        queries.nearest_vectors,
        queries.vector_components,
        queries.warc_round_trip,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus_dir, query):
    expected = sorted(query(spark, corpus_dir).collect())
    with losing_shuffles(spark):
        actual = sorted(query(spark, corpus_dir).collect())
    assert expected and actual == expected
