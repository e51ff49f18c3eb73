"""Streaming jobs that process feed files as they arrive in the data directory.

Each job processes the available files and returns its result table. Rerunning with the same
``output`` processes only new files. Set ``every`` to a trigger interval, such as '1 minute', to
keep the job running.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import PAIR_ANCHOR_MOVIE_ID
from reelkin.operators.catalog import attach_titles
from reelkin.plans.clusters import load_stored_centres
from reelkin.sources.folders import fingerprint
from reelkin.sources.tables import read_table, stream_table, table_path
from reelkin.streaming.catalog import ClusterAssignments
from reelkin.streaming.ingest import RatingIngest
from reelkin.streaming.ratings import (
    AnchorSimilarity,
    DailyCharts,
    MovieTotals,
    SessionPairs,
)
from reelkin.streaming.requests import RequestResponses, RequestFollowups


def stream_ingest_rating_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest incoming rating lines exactly once and quarantine malformed ones."""
    return RatingIngest(stream_table(spark, data_dir, "rating_lines"), output).run(
        every
    )


def stream_movie_rating_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each movie's rater count and mean from rating inserts, updates and deletes."""
    return MovieTotals(spark, output).run(
        stream_table(spark, data_dir, "rating_events"), every
    )


def stream_anchor_similarity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    anchor: int = PAIR_ANCHOR_MOVIE_ID,
) -> DataFrame:
    """Maintain the anchor movie's co-rater cosines from rating inserts, updates and deletes."""
    events = stream_table(spark, data_dir, "rating_events")
    return AnchorSimilarity(spark, output, anchor).run(events, every)


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each day's most rated titles, updating past days when late events arrive."""
    rankings = DailyCharts(spark, output).run(
        stream_table(spark, data_dir, "rating_events"), every
    )
    return attach_titles(rankings, read_table(spark, data_dir, "movies"))


def stream_session_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count how often each pair of movies is rated in the same user session."""
    return SessionPairs(spark, output).run(
        stream_table(spark, data_dir, "rating_events"), every
    )


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Serve more-like-this requests from stored neighbours, excluding movies the user has rated."""
    job = RequestResponses(spark, output)
    digest = fingerprint(spark, table_path(data_dir, "ratings"))
    job.publish(read_table(spark, data_dir, "ratings"), f"ratings-{digest}")
    return job.run(stream_table(spark, data_dir, "anchor_requests"), every)


def stream_request_followups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Measure how often a more-like-this request is followed by a rating within an hour."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("anchor_requests", "rating_events")
    )
    return RequestFollowups(spark, output).run(
        RequestFollowups.combine(*streams), every
    )


def stream_cluster_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Assign new and updated movies to the stored genre clusters as catalog changes arrive."""
    job = ClusterAssignments(spark, load_stored_centres(spark, data_dir), output)
    return job.run(stream_table(spark, data_dir, "catalog_changes"), every)
