"""User activity over time: rating sessions and follow-up ratings after a request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lag,
    min_by,
    struct,
    unix_micros,
)

from reelkin.functions.scalars import MICROS_PER_SECOND, time_bucket
from reelkin.operators.stripes import Stripes
from reelkin.scaling.sizing import materialize_lookup
from reelkin.scaling.skew import grid_join
from reelkin.sources.scratch import checkpoint

SESSION_GAP_SECONDS = 30 * 60
FOLLOWUP_SECONDS = 60 * 60


def with_session_ids(
    events: DataFrame, key_columns: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add a per-key ``session`` id that increments when a ``rated_at`` gap exceeds ``gap_seconds``.

    Events in the same time bucket of ``gap_seconds`` always share a session. The window therefore
    runs over each key's non-empty buckets, which are few even for a heavily skewed key.
    """
    bucketed_events = events.withColumn("_slot", time_bucket("rated_at", gap_seconds))
    event_micros = unix_micros("rated_at")
    bucket_window = Window.partitionBy(*key_columns).orderBy("_slot")
    idle_micros = col("first") - lag("last").over(bucket_window)
    sessions = (
        bucketed_events.groupBy(*key_columns, "_slot")
        .agg(F.min(event_micros).alias("first"), F.max(event_micros).alias("last"))
        .withColumn("follows_pause", idle_micros > gap_seconds * MICROS_PER_SECOND)
        .select(
            *key_columns,
            "_slot",
            count_if("follows_pause").over(bucket_window).alias("session")
        )
    )
    return bucketed_events.join(
        materialize_lookup(sessions), [*key_columns, "_slot"]
    ).drop("_slot")


def count_session_pairs(
    events: DataFrame,
    key_columns: Sequence[str] = ("user_id",),
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Count, per key and movie pair, the sessions in which both were rated, as ``n_sessions``."""
    session_key = [*key_columns, "session"]
    session_movies = (
        with_session_ids(events, key_columns, gap_seconds)
        .select(*session_key, "movie_id")
        .distinct()
    )
    n_sessions = count("*").alias("n_sessions")
    return Stripes.of(checkpoint(session_movies), session_key).aggregate(
        [n_sessions], by=key_columns
    )


def request_time_bucket(bucket_seconds: int) -> Column:
    """Return the time bucket of ``requested_at`` as ``slot``."""
    return time_bucket("requested_at", bucket_seconds).alias("slot")


def explode_candidate_time_buckets(bucket_seconds: int) -> Column:
    """Explode an event into its previous and current time buckets to match preceding requests."""
    event_bucket = time_bucket("rated_at", bucket_seconds)
    return explode(array(event_bucket - 1, event_bucket)).alias("slot")


def count_followups(
    requests: DataFrame, events: DataFrame, window_seconds: int = FOLLOWUP_SECONDS
) -> DataFrame:
    """Aggregate the user's ratings of other movies within ``window_seconds`` after each request.

    Joining on user and time bucket limits each request to nearby events. Keys that are skewed on
    both sides are split into tiles across the cluster, each pre-aggregated before the next shuffle.
    """
    requested_movie = col("movie_id").alias("own")
    bucketed_requests = requests.select(
        "user_id",
        request_time_bucket(window_seconds),
        "request_id",
        "requested_at",
        requested_movie,
    )
    bucketed_events = events.select(
        "user_id",
        explode_candidate_time_buckets(window_seconds),
        "event_id",
        "rated_at",
        "movie_id",
        "rating",
    )
    bucketed_requests = checkpoint(bucketed_requests)
    bucketed_events = checkpoint(bucketed_events)
    delay_micros = unix_micros("rated_at") - unix_micros("requested_at")
    followups = (
        grid_join(
            bucketed_requests,
            bucketed_events,
            ["user_id", "slot"],
            "request_id",
            "event_id",
        )
        .filter(
            delay_micros.between(1, window_seconds * MICROS_PER_SECOND)
            & (col("movie_id") != col("own"))
        )
        .groupBy("request_id")
        .agg(
            count("*").alias("n_followups"),
            min_by("movie_id", struct("rated_at", "event_id")).alias("first_movie_id"),
            avg("rating").alias("mean_rating"),
        )
    )
    return (
        bucketed_requests.select("request_id")
        .join(followups, "request_id", "left")
        .fillna(0, "n_followups")
    )
