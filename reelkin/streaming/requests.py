"""Streaming jobs that process more-like-this requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.operators.activity import (
    FOLLOWUP_SECONDS,
    count_followups,
    explode_candidate_time_buckets,
    request_time_bucket,
)
from reelkin.operators.changes import filter_rating_upserts
from reelkin.operators.neighbours import co_rater_neighbours
from reelkin.operators.ranking import collect_ranked_arrays
from reelkin.operators.ratings import get_distinct_interactions
from reelkin.scaling.concurrency import run_concurrently
from reelkin.scaling.sizing import materialize_lookup
from reelkin.sources.scratch import checkpoint
from reelkin.sources.tables import SCHEMAS
from reelkin.streaming.base import StreamJob

LIST_SCHEMA = "movie_id bigint, place int, neighbour_id bigint"
RATED_SCHEMA = "user_id bigint, neighbour_id bigint"
RESPONSE_SCHEMA = "request_id bigint, anchor_id bigint, neighbour_ids array<bigint>"
REQUEST_SCHEMA = SCHEMAS["anchor_requests"]
EVENT_SCHEMA = "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp"
FOLLOWUP_SCHEMA = (
    "request_id bigint, n_followups bigint, first_movie_id bigint, mean_rating double"
)

_RATED_JOIN_KEYS = ["user_id", "neighbour_id"]


class RequestResponses(StreamJob):
    """Respond to each request with its anchor's neighbours, excluding movies the user has rated.

    Call :meth:`publish` before starting the stream. Data published later takes effect from the
    next micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.rated = self._table("rated", RATED_SCHEMA, _RATED_JOIN_KEYS)
        self.lists = self._table("lists", LIST_SCHEMA, ["movie_id"])
        self.answers = self._table("answers", RESPONSE_SCHEMA, ["request_id"])

    def publish(self, ratings: DataFrame, label: str | None = None) -> None:
        """Publish neighbour lists and user-movie interactions, unless ``label`` is already committed."""
        if not self.lists.has(label):
            self.rated.publish(
                get_distinct_interactions(ratings).toDF(*_RATED_JOIN_KEYS), label
            )
            self.lists.publish(co_rater_neighbours(ratings), label)

    def apply(self, batch: DataFrame, label: str) -> None:
        neighbours = materialize_lookup(
            self.lists.read_matching(batch.select("movie_id"))
        )
        candidates = checkpoint(batch.join(neighbours, "movie_id"))
        is_signed_in = col("user_id").isNotNull()
        rated = materialize_lookup(
            self.rated.read_matching(
                candidates.filter(is_signed_in).select(*_RATED_JOIN_KEYS)
            )
        )
        unrated = candidates.filter(is_signed_in).join(
            rated, _RATED_JOIN_KEYS, "left_anti"
        )
        recommendations = unrated.unionByName(candidates.filter(~is_signed_in))
        requests = batch.select("request_id", col("movie_id").alias("anchor_id"))
        responses = collect_ranked_arrays(
            recommendations, requests, "request_id", neighbour_ids="neighbour_id"
        )
        self.answers.merge(responses, label=label)

    def read(self) -> DataFrame:
        return self.answers.read()


class RequestFollowups(StreamJob):
    """Aggregate the ratings that a signed-in user gave other movies shortly after each request.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both
    streams are stored, and each batch recomputes the requests in the time buckets it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        seconds: int = FOLLOWUP_SECONDS,
    ) -> None:
        super().__init__(spark, folder, seconds=seconds)
        self.seconds = seconds
        self.requests = self._table(
            "requests", REQUEST_SCHEMA, ["user_id", "request_id"]
        )
        self.events = self._table("events", EVENT_SCHEMA, ["user_id", "event_id"])
        self.followups = self._table("followups", FOLLOWUP_SCHEMA, ["request_id"])

    @staticmethod
    def combine(requests: DataFrame, events: DataFrame) -> DataFrame:
        """Union signed-in requests and rating upserts into this job's input stream."""
        signed_in_requests = requests.filter(col("user_id").isNotNull())
        return signed_in_requests.unionByName(
            filter_rating_upserts(events), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        is_request = col("request_id").isNotNull()
        new_requests = batch.filter(is_request)
        new_events = batch.filter(~is_request)
        time_buckets = new_requests.select(
            "user_id", request_time_bucket(self.seconds)
        ).unionByName(
            new_events.select("user_id", explode_candidate_time_buckets(self.seconds))
        )
        affected_buckets, _, _ = run_concurrently(
            self.spark,
            lambda: materialize_lookup(time_buckets.distinct()),
            lambda: self.requests.merge(new_requests, label=label),
            lambda: self.events.merge(new_events.distinct(), label=label),
        )
        users = batch.select("user_id")
        requests = self.requests.read_matching(users).select(
            "*", request_time_bucket(self.seconds)
        )
        events = self.events.read_matching(users).select(
            "*", explode_candidate_time_buckets(self.seconds)
        )
        requests, events = (
            df.join(affected_buckets, affected_buckets.columns, "left_semi").drop(
                "slot"
            )
            for df in (requests, events)
        )
        followups = count_followups(requests, events.distinct(), self.seconds)
        self.followups.merge(followups, label=label)

    def read(self) -> DataFrame:
        return self.followups.read()
