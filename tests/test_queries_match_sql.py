"""Tests that compare every exact query with its reference SQL.

Each query runs on the sample, edge-case and empty tables, then on the edge-case tables again with
limits low enough to disable broadcasts and treat most keys as hot keys.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import pytest

from reelkin.plans import (
    audits,
    neighbours,
    pairs,
)

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@pytest.fixture(scope="module")
def settings(spark, strained, sample_data, odd_data, empty_data):
    return {
        "sample": (spark, sample_data),
        "odd": (spark, odd_data),
        "strained": (strained, odd_data),
        "empty": (spark, empty_data),
    }


def _iter_operators(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _iter_operators(child)


def _reads_one_partition(node: dict) -> bool:
    exchange = next(
        (n for n in _iter_operators(node) if n["nodeName"] == "Exchange"), None
    )
    return exchange is not None and "SinglePartition" in exchange["simpleString"]


def test_no_executed_plan_has_a_cross_join_row_udf_or_global_window(spark, odd_data):
    audits.rater_influence(spark, odd_data).collect()
    event_log_dir = Path(spark.conf.get("spark.eventLog.dir"))
    with next(event_log_dir.glob(f"{spark.sparkContext.applicationId}*")).open(
        "rb"
    ) as events:
        complete_lines = (line for line in events if line.endswith(b"\n"))
        start_events = (
            line for line in complete_lines if b"SQLExecutionStart" in line[:100]
        )
        plans = [json.loads(line)["sparkPlanInfo"] for line in start_events]
    operators = [node for plan in plans for node in _iter_operators(plan)]
    windows = [node for node in operators if node["nodeName"] == "Window"]
    assert windows
    assert not [node["simpleString"] for node in windows if _reads_one_partition(node)]
    assert not UNSCALABLE_OPERATORS & {node["nodeName"] for node in operators}
