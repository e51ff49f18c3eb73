"""Tests for streaming jobs across multiple micro-batches, restarts and mid-batch failures."""

import re
import time

import pyarrow.parquet as pq
import pytest

from reelkin.operators.activity import count_followups
from reelkin.plans import streams, streams_sql
from reelkin.sources.tables import stream_table
from reelkin.streaming.ratings import AnchorSimilarity, MovieTotals, SessionPairs
from tests import odd_tables
from tests.building import (
    make_timestamp,
    get_executed_plan,
    make_session_with_limits,
    make_table,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.side_by_side

FEEDS = ["rating_lines", "rating_events", "anchor_requests", "catalog_changes"]

TABLE_STREAMS = {
    streams.stream_movie_rating_totals: streams_sql.MOVIE_RATING_TOTALS,
    streams.stream_anchor_similarity: streams_sql.ANCHOR_SIMILARITY,
    streams.stream_trending_movies: streams_sql.TRENDING_MOVIES,
    streams.stream_session_pairs: streams_sql.SESSION_PAIRS,
    streams.stream_answer_requests: streams_sql.REQUEST_ANSWERS,
    streams.stream_request_followups: streams_sql.REQUEST_FOLLOWUPS,
    streams.stream_cluster_catalog_changes: streams_sql.CLUSTERS_OF_CHANGED_MOVIES,
}


def write_feed_batch(data_dir, batch_index):
    """Append a third of each feed's rows. The first batch also writes the static tables."""
    tables = odd_tables.build()
    for name in FEEDS:
        odd_tables.append_table_file(data_dir, name, tables.pop(name)[batch_index::3])
    if batch_index == 0:
        odd_tables.write_tables(data_dir, tables)


@pytest.mark.parametrize("stream", TABLE_STREAMS, ids=lambda stream: stream.__name__)
def test_stream_recovers_from_failure_between_writes(spark, tmp_path, stopping, stream):
    data_dir = str(tmp_path)
    output = str(tmp_path / "output")
    write_feed_batch(tmp_path, 0)
    assert_matches_sql(stream(spark, data_dir, output), data_dir, TABLE_STREAMS[stream])
    write_feed_batch(tmp_path, 1)
    with stopping("after", output):
        stream(spark, data_dir, output)
    write_feed_batch(tmp_path, 2)
    assert_matches_sql(stream(spark, data_dir, output), data_dir, TABLE_STREAMS[stream])


def test_rating_lines_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    for batch_index in range(3):
        write_feed_batch(tmp_path, batch_index)
        loaded = streams.stream_ingest_rating_lines(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert_matches_sql(loaded, str(tmp_path), streams_sql.ACCEPTED_RATING_LINES)


def test_stream_rejects_restart_with_different_anchor(spark, tmp_path):
    AnchorSimilarity(spark, str(tmp_path), anchor=231)
    with pytest.raises(ValueError, match="holds another run"):
        AnchorSimilarity(spark, str(tmp_path), anchor=2)


def test_late_event_merges_two_sessions(spark, tmp_path):
    def run_batch(*movies_and_minutes):
        rows = [
            (0, 1, movie, None, False, make_timestamp(minutes=m), make_timestamp())
            for movie, m in movies_and_minutes
        ]
        odd_tables.append_table_file(tmp_path, "rating_events", rows)
        events = stream_table(spark, str(tmp_path), "rating_events")
        return SessionPairs(spark, str(tmp_path / "output")).run(events)

    assert_rows_equal(run_batch((1, 0), (2, 0), (1, 60), (2, 90)), [(1, 2, 2, 1)])
    assert_rows_equal(run_batch((3, 30)), [(1, 2, 1, 1), (1, 3, 1, 1), (2, 3, 1, 1)])


def test_extreme_rating_outside_one_hour_window_does_not_affect_mean(table):
    events = [
        (1, 7, 10, 3.5, False, make_timestamp(minutes=5)),
        (2, 7, 11, 1e17, False, make_timestamp(minutes=99)),
    ]
    requests = table(
        "anchor_requests", [(1, 7, 2, make_timestamp()), (2, 8, 2, make_timestamp())]
    )
    actual = count_followups(requests, table("rating_events", events))
    assert_rows_equal(actual, [(1, 1, 10, 3.5), (2, 0, None, None)])


def test_single_user_burst_is_partitioned_across_grid_join_chunks(strained):
    request_rows = [(n, 7, 0, make_timestamp(seconds=n)) for n in range(90)]
    requests = make_table(strained, "anchor_requests", request_rows)
    events = [(n, 7, n, 2.0, False, make_timestamp(seconds=n)) for n in range(1, 101)]
    actual = count_followups(requests, make_table(strained, "rating_events", events))
    assert_rows_equal(actual, [(n, 100 - n, n + 1, 2.0) for n in range(90)])
    assert re.search(
        r"hashpartitioning\(user_id.*_left_chunk.*_right_chunk",
        get_executed_plan(actual),
    )


@pytest.mark.parametrize(
    ("stream", "large_table"),
    [
        (streams.stream_movie_rating_totals, "standing"),
        (streams.stream_anchor_similarity, "standing"),
        (streams.stream_session_pairs, "activity"),
        (streams.stream_answer_requests, "rated"),
        (streams.stream_request_followups, "events"),
    ],
)
def test_small_batch_prunes_unrelated_user_buckets(
    spark, tmp_path, stream, large_table
):
    session = make_session_with_limits(spark, bucket_bytes=900)
    output = tmp_path / "output"
    write_feed_batch(tmp_path, 0)
    stream(session, str(tmp_path), str(output))
    part_files = (output / large_table).glob("*/_bucket=*/*.parquet")
    unrelated_files = [
        path
        for path in part_files
        if 7 not in pq.read_table(path)["user_id"].to_pylist()
    ]
    assert unrelated_files
    for path in unrelated_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_text("not a Parquet file")

    odd_tables.append_table_file(
        tmp_path,
        "rating_events",
        [(9001, 7, 231, 1.5, False, make_timestamp(days=2), make_timestamp())],
    )
    odd_tables.append_table_file(
        tmp_path, "anchor_requests", [(9001, 7, 2, make_timestamp(days=2, minutes=-5))]
    )
    actual = stream(session, str(tmp_path), str(output))
    assert_matches_sql(actual, str(tmp_path), TABLE_STREAMS[stream])


def test_running_stream_updates_table_after_each_batch(spark, tmp_path):
    job = MovieTotals(spark, str(tmp_path / "output"))

    def wait_for_totals(label):
        deadline = time.monotonic() + 120
        while not job.totals.has(label) and time.monotonic() < deadline:
            query.awaitTermination(0.1)
        return job.read()

    initial_events = [
        (1, 1, 10, 4.0, False, make_timestamp(), make_timestamp()),
        (2, 1, 20, 3.0, False, make_timestamp(), make_timestamp()),
    ]
    odd_tables.append_table_file(tmp_path, "rating_events", initial_events)
    query = job.start(
        stream_table(spark, str(tmp_path), "rating_events"), every="200 milliseconds"
    )
    try:
        assert_rows_equal(wait_for_totals("batch-0"), [(10, 1, 4, 16), (20, 1, 3, 9)])
        odd_tables.append_table_file(
            tmp_path,
            "rating_events",
            [(3, 1, 10, None, True, make_timestamp(days=1), make_timestamp())],
        )
        assert_rows_equal(wait_for_totals("batch-1"), [(20, 1, 3, 9)])
    finally:
        query.stop()
