"""Tests that results are unchanged by repeated loss of shuffle output and cached blocks."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelkin.plans import audits, neighbours, updates
from tests.comparing import as_tuples, assert_rows_equal

pytestmark = pytest.mark.side_by_side

N_EXECUTOR_LOSSES = 15
SECONDS_BETWEEN_LOSSES = 0.5

QUERIES = [
    neighbours.top_neighbours_by_ratings,
    neighbours.genre_neighbours,
    audits.rater_influence,
    updates.merge_rating_events,
]


def simulate_executor_loss(spark) -> None:
    """Drop the executor's shuffle output and cached blocks. Local mode has only one executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@pytest.fixture(scope="module")
def undisturbed(spark, odd_data) -> Iterator[dict]:
    """Yield each query's baseline result, computed before the simulated executor losses start."""
    results = {query: as_tuples(query(spark, odd_data)) for query in QUERIES}
    stop_event = threading.Event()

    def inject_executor_losses() -> None:
        for _ in range(N_EXECUTOR_LOSSES):
            if not stop_event.wait(SECONDS_BETWEEN_LOSSES):
                simulate_executor_loss(spark)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_executor_losses)
        yield results
        stop_event.set()
        future.result()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_by_repeated_executor_loss(
    spark, odd_data, undisturbed, query
):
    assert_rows_equal(query(spark, odd_data), undisturbed[query])
