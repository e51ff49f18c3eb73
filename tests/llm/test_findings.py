"""Tests that findings too large to broadcast are joined to their documents with a shuffle join."""

import pytest
from pyspark.sql.functions import array, current_timestamp

from reelkin.llm import queries, simhash, substrings
from reelkin.llm.documents import KEY_COLUMNS, build_key_columns, keyed_texts
from reelkin.llm.findings import join_findings
from reelkin.sources.scratch import write_scratch_table
from tests.building import get_executed_plan, make_session_with_limits, make_table
from tests.comparing import as_tuples, assert_rows_equal
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text

pytestmark = pytest.mark.side_by_side

ROWS = [
    (n, f"{generate_text(n % 250, 40)} {generate_text(n % 7, 25)}") for n in range(300)
] + make_edge_case_rows()


@pytest.fixture(scope="module")
def crowded(spark):
    """Provide a session whose broadcast limit is too low for the findings."""
    session = make_session_with_limits(spark, broadcast_bytes=2000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def make_findings(corpus):
    """Build findings for two thirds of the first 300 documents, edge-case rows and one unmatched key."""
    flagged_docs = keyed_texts(corpus).filter("doc_order % 3 > 0 OR doc_order >= 300")
    findings = flagged_docs.select(
        *KEY_COLUMNS, array("doc_order", "doc_id").alias("marks")
    ).distinct()
    return write_scratch_table(
        findings.union(corpus.sparkSession.sql("SELECT -1L, -1L, array(1L)"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_findings_use_sort_merge_join_without_python_udf(crowded, how):
    corpus = write_scratch_table(
        make_documents(crowded, ROWS).withColumn("stretch", current_timestamp())
    )
    findings = make_findings(corpus)
    join_keys = build_key_columns(corpus)
    joined = join_findings(corpus, findings, join_keys, how)
    join_conditions = [
        findings[name] == key for name, key in zip(KEY_COLUMNS, join_keys, strict=True)
    ]
    expected = corpus.join(findings, join_conditions, how).drop(
        *(findings[name] for name in KEY_COLUMNS)
    )
    assert joined.dtypes == expected.dtypes
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, expected.collect()))
    plan = get_executed_plan(joined)
    assert (
        "SortMergeJoin" in plan and "MapInArrow" not in plan and "Broadcast" not in plan
    )


def test_semi_and_anti_joins_handle_unmatched_rows_and_duplicate_keys(crowded):
    corpus = write_scratch_table(crowded.range(1000, numPartitions=2)).filter("id != 5")
    findings = write_scratch_table(crowded.range(900).selectExpr("id % 150 AS id"))
    matched, unmatched = (
        join_findings(corpus, findings, ["id"], how) for how in ("semi", "anti")
    )
    assert_rows_equal(matched, [(n,) for n in range(150) if n != 5])
    assert_rows_equal(unmatched, [(n,) for n in range(150, 1000)])
    assert (
        join_findings(corpus.filter("id < 0"), findings, ["id"], "anti").collect() == []
    )


def test_join_works_with_broadcast_disabled(strained):
    corpus, findings = (
        write_scratch_table(strained.range(0, 200, step)) for step in (1, 3)
    )
    assert_rows_equal(
        join_findings(corpus, findings, ["id"], "semi"), as_tuples(findings)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_key_triggers_aqe_skew_join(spark, how):
    session = make_session_with_limits(spark, broadcast_bytes=0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    skewed_df = session.range(9000, numPartitions=3).selectExpr(
        "id", "IF(id < 100, id, 0) AS content"
    )
    findings = write_scratch_table(session.range(0, 100, 2).toDF("content"))
    joined = join_findings(write_scratch_table(skewed_df), findings, ["content"], how)
    assert "skew=true" in get_executed_plan(joined)
    assert (
        joined.count() == {"inner": 8950, "left": 9000, "semi": 8950, "anti": 50}[how]
    )


def test_repartitioned_corpus_uses_shuffle_join(crowded):
    corpus = write_scratch_table(make_documents(crowded, ROWS)).repartition(2)
    joined = join_findings(
        corpus, make_findings(corpus), build_key_columns(corpus), "anti"
    )
    assert "MapInArrow" not in get_executed_plan(joined)
    assert_rows_equal(joined.select("doc_id"), [(n,) for n in range(0, 300, 3)])


@pytest.mark.parametrize(
    "operator", [simhash.drop_near_duplicates, substrings.remove_repeats]
)
def test_operators_return_same_rows_with_shuffle_join(spark, crowded, operator):
    actual = operator(write_scratch_table(make_documents(crowded, ROWS)))
    expected = operator(make_documents(spark, ROWS))
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))
    plan = get_executed_plan(actual)
    assert "SortMergeJoin" in plan and "row_index" not in plan


def test_archived_pages_returns_same_records_with_shuffle_join(
    spark, crowded, tmp_path
):
    pages = [
        (n, None, generate_text(n % 40, 300) if n % 9 else None) for n in range(160)
    ]
    pages_df = make_table(spark, "page_id bigint, url string, html string", pages)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    expected = as_tuples(queries.archived_pages(spark, str(tmp_path)))
    assert_rows_equal(queries.archived_pages(crowded, str(tmp_path)), expected)
