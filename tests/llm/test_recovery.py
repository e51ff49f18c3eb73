"""Tests that corpus jobs return the same results after executor loss and task retries."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa

from reelkin.llm import files, queries
from tests.comparing import as_tuples, assert_rows_equal
from tests.test_executor_loss import simulate_executor_loss

QUERIES = [
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.sharded_tokens,
]

N_EXECUTOR_LOSSES = 12


def test_results_are_unchanged_after_repeated_executor_loss(spark, sample_data):
    def run_query(query):
        return as_tuples(query(spark, sample_data))

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        expected = list(pool.map(run_query, QUERIES))
        actual = pool.map(run_query, QUERIES)
        for _ in range(N_EXECUTOR_LOSSES):
            time.sleep(0.5)
            simulate_executor_loss(spark)
        assert list(actual) == expected


def test_publishes_only_files_in_committed_manifest(spark, tmp_path):
    def write_batches(batches, staging):
        for batch in batches:
            staging.append(b"like the file of a lost attempt")
            yield pa.record_batch({"file": [staging.append(bytes(len(batch)))[0]]})

    output_dir = f"{tmp_path}/written"
    files.write_files(
        spark.range(10, numPartitions=2),
        output_dir,
        write_batches,
        "file string",
        ".bin",
        0,
    )
    assert_rows_equal(
        files.list_files(spark, files.data_folder(output_dir)).select("length"),
        [(5,), (5,)],
    )
