"""Tests that an interrupted pipeline resumes from the failed stage unless its input has changed."""

from unittest import mock

import pytest

import corpus_pipeline
from reelkin.llm import language, token_shards
from reelkin.sources.runs import read_report, read_stage
from tests.building import make_table
from tests.comparing import as_tuples, assert_rows_equal
from tests.llm.corpora import make_documents, generate_text


def test_resumes_after_shard_write_failure(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    rows = [(n, generate_text(n % 40, 120), "north", "web") for n in range(42)] + [
        (50, None)
    ]
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_table(
        spark, "item_id bigint, text string", [(1, generate_text(7, 30))]
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")

    def fail_after_partial_write(docs_df, folder):
        docs_df.limit(1).write.parquet(f"{folder}/manifest")
        raise RuntimeError("stopped on purpose")

    with (
        mock.patch.object(token_shards, "write_shards", fail_after_partial_write),
        pytest.raises(RuntimeError, match="stopped on purpose"),
    ):
        corpus_pipeline.run(spark, data_dir, output_dir)
    with mock.patch.object(
        language, "fit_languages", side_effect=AssertionError("stage repeated")
    ):
        encoded_df = corpus_pipeline.run(spark, data_dir, output_dir)
    mixed = as_tuples(read_stage(spark, output_dir, "source_mixing").select("doc_id"))
    assert_rows_equal(encoded_df.select("doc_id"), mixed)
    counts = read_report(spark, output_dir)["n_documents"]
    assert [*counts.values()] == [43, 42, 40, 39, len(mixed), len(mixed)]

    benchmark_df.write.mode("append").parquet(f"{data_dir}/benchmark.parquet")
    with pytest.raises(ValueError, match="holds another run"):
        corpus_pipeline.run(spark, data_dir, output_dir)
