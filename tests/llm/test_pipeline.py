"""Tests for each corpus pipeline stage, using a corpus with injected data quality issues."""

import numpy as np
import pytest

import corpus_pipeline
from reelkin.llm import token_shards
from reelkin.llm.documents import DOCUMENT_COLUMNS
from tests.building import make_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    generate_text,
)

pytestmark = pytest.mark.side_by_side

BENCHMARK_TEXT = generate_text(999, 30)


def run(spark, data_dir, rows):
    """Run the pipeline and return the output rows of each stage."""
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_table(
        spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)]
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == DOCUMENT_COLUMNS for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    languages = [*SYLLABLES]
    sources = ["web"] * 4 + ["books"]
    clean = [
        (n, generate_text(n, 120, languages[n % 3]), languages[n % 3], sources[n % 5])
        for n in range(300)
    ]
    unknown_language = [
        (400, None),
        (401, ""),
        (402, "12 + 34"),
        (403, "γλώσσα που δεν ξέρουμε " * 9),
    ]
    duplicates = [
        clean[0],
        (410, clean[3][1].upper()),
        (411, clean[6][1].replace(" ", "\n")),
    ]
    contaminated = (420, f"{generate_text(420, 200)} {BENCHMARK_TEXT}", "north", "web")
    stages = run(
        spark, tmp_path, [*clean, *unknown_language, *duplicates, contaminated]
    )
    filtered, deduplicated, decontaminated, mixed, encoded = (
        sorted(r.doc_id for r in rows) for rows in stages
    )
    assert filtered == [0, *range(300), 410, 411, 420]
    assert deduplicated == [*range(300), 420]
    assert decontaminated == [*range(300)]
    assert 120 < len(mixed) < 180 and np.mean([n % 5 == 4 for n in mixed]) > 0.27
    assert encoded == mixed == sorted(set(mixed))
    assert token_shards.read_documents(spark, f"{tmp_path}/out/shards").count() == len(
        mixed
    )


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS[:3])]], ids=["empty", "all rejected"]
)
def test_handles_empty_or_fully_rejected_input(spark, tmp_path, rows):
    assert run(spark, tmp_path, rows) == [[]] * len(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, sample_data, name):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 3000), "north", "web") for n in range(20)
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_documents(spark, rows), sample_data
    )
    assert (
        set() < {row.doc_id for row in result_df.collect()} <= {row[0] for row in rows}
    )
