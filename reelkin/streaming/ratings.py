"""Streaming jobs that process rating events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
)

from reelkin.defaults import TOP_K, PAIR_ANCHOR_MOVIE_ID
from reelkin.functions.scalars import utc_date
from reelkin.operators.activity import SESSION_GAP_SECONDS, count_session_pairs
from reelkin.operators.anchor import lookup_movie
from reelkin.operators.changes import filter_rating_upserts, get_latest_rating_events
from reelkin.operators.pair_rows import PAIR_KEY, make_pair_key
from reelkin.operators.ranking import top_k_per_group
from reelkin.operators.ratings import CELL_KEY, filter_finite_ratings
from reelkin.operators.similarity import with_pair_cosine
from reelkin.scaling.sizing import broadcast_if_small
from reelkin.sources.scratch import checkpoint
from reelkin.sources.versioned import VersionedTable
from reelkin.stores.latest import CURRENT_RATINGS_SCHEMA
from reelkin.streaming.base import StreamJob

RATING_COUNTS_SCHEMA = "movie_id bigint, rating double, n bigint"
ANCHOR_COUNTS_SCHEMA = "movie_id bigint, rating double, of_anchor double, n bigint"
TOTALS_SCHEMA = (
    "movie_id bigint, n_raters bigint, mean_rating double, sum_squares double"
)
SIMILARITY_SCHEMA = "movie_a bigint, movie_b bigint, n_common bigint, cosine double"
CHART_SCHEMA = "rated_on date, place int, movie_id bigint, n_ratings bigint, mean_rating double, n_late bigint"
ACTIVITY_SCHEMA = "user_id bigint, movie_id bigint, rated_at timestamp"
SESSION_PAIR_SCHEMA = (
    "movie_a bigint, movie_b bigint, n_sessions bigint, n_users bigint"
)


def add_to_counts(table: VersionedTable, deltas: DataFrame, label: str) -> None:
    """Add signed deltas to each key's stored counts and delete keys whose counts are all zero."""
    count_cols = [name for name in table.columns if name not in table.key]
    is_zero = array(*count_cols) == array_repeat(lit(0).cast("bigint"), len(count_cols))

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.key).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    deltas = sum_by_key(deltas).filter(~is_zero)
    if table.version_number():
        deltas = checkpoint(deltas)
        deltas = checkpoint(
            sum_by_key(
                table.read_matching(deltas.select(*table.key)).unionByName(deltas)
            )
        )
    table.merge(deltas.filter(~is_zero), remove=deltas.filter(is_zero), label=label)


def _build_signed_deltas(after: DataFrame, before: DataFrame) -> DataFrame:
    """Union the new state's rows (``n`` = 1) with the old state's rows (``n`` = -1)."""
    return after.withColumn("n", lit(1)).unionByName(before.withColumn("n", lit(-1)))


def _weighted_sum(value: Column) -> Column:
    return F.sum(col("n") * value)


class MovieTotals(StreamJob):
    """Maintain the count, mean and sum of squares of each movie's current ratings.

    Spark's state store tracks the latest event for each user and movie. Each batch updates a small
    per-movie histogram of rating values, from which the totals are derived. This avoids rescanning
    a popular movie's ratings, and deletes leave no accumulated floating-point error.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.standing = self._table("standing", CURRENT_RATINGS_SCHEMA, CELL_KEY)
        self.tally = self._table("tally", RATING_COUNTS_SCHEMA, ["movie_id", "rating"])
        self.totals = self._table("totals", TOTALS_SCHEMA, ["movie_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_rating_events(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        # Update the counts first, because their deltas depend on the pre-batch ratings.
        if not self.tally.has(label):
            previous_ratings = self.standing.read_matching(batch.select(*CELL_KEY))
            add_to_counts(
                self.tally,
                filter_finite_ratings(_build_signed_deltas(batch, previous_ratings)),
                label,
            )
        self.standing.merge(batch, label=label)
        affected_movies = batch.select("movie_id").distinct()
        rating = col("rating")
        totals = (
            self.tally.read_matching(affected_movies)
            .groupBy("movie_id")
            .agg(
                F.sum("n").alias("n_raters"),
                (_weighted_sum(rating) / F.sum("n")).alias("mean_rating"),
                _weighted_sum(rating * rating).alias("sum_squares"),
            )
        )
        self.totals.merge(totals, remove=affected_movies, label=label)

    def read(self) -> DataFrame:
        return self.totals.read()


class AnchorSimilarity(StreamJob):
    """Maintain co-rater cosine similarities to one anchor movie over the current ratings.

    For each movie, a table counts the users with each (movie rating, anchor rating) combination.
    Each batch updates these counts incrementally, reading only the ratings of its own users.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        anchor: int = PAIR_ANCHOR_MOVIE_ID,
    ) -> None:
        super().__init__(spark, folder, anchor=anchor)
        self.anchor = anchor
        self.standing = self._table("standing", CURRENT_RATINGS_SCHEMA, CELL_KEY)
        self.tally = self._table(
            "tally", ANCHOR_COUNTS_SCHEMA, ["movie_id", "rating", "of_anchor"]
        )
        self.similarities = self._table("similarities", SIMILARITY_SCHEMA, PAIR_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_rating_events(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        # Merge the current ratings last, because the other tables depend on their pre-batch state.
        if self.standing.has(label):
            return
        deltas = checkpoint(self._moves(batch))
        add_to_counts(self.tally, deltas, label)
        affected_movies = deltas.select("movie_id").distinct()
        pair_key = make_pair_key("movie_id", lit(self.anchor))
        rating = col("rating")
        anchor_rating = col("of_anchor")
        stats = (
            self.tally.read_matching(affected_movies)
            .groupBy(*pair_key)
            .agg(
                F.sum("n").alias("n_common"),
                _weighted_sum(rating * anchor_rating).alias("dot"),
                _weighted_sum(rating * rating).alias("sq_a"),
                _weighted_sum(anchor_rating * anchor_rating).alias("sq_b"),
            )
        )
        self.similarities.merge(
            with_pair_cosine(stats),
            remove=affected_movies.select(*pair_key),
            label=label,
        )
        self.standing.merge(batch, label=label)

    def _moves(self, batch: DataFrame) -> DataFrame:
        """Compute count deltas for the batch's users: post-batch minus pre-batch co-ratings."""
        before = self.standing.read_matching(batch.select("user_id"))
        after = before.join(batch, CELL_KEY, "left_anti").unionByName(batch)
        signed_ratings = checkpoint(
            filter_finite_ratings(_build_signed_deltas(after, before)).select(
                *CELL_KEY, "rating", "n"
            )
        )
        anchor_ratings = lookup_movie(signed_ratings, self.anchor).select(
            "user_id", "n", "rating"
        )
        anchor_ratings = broadcast_if_small(
            anchor_ratings.withColumnRenamed("rating", "of_anchor")
        )
        co_rated = signed_ratings.filter(col("movie_id") != self.anchor).join(
            anchor_ratings, ["user_id", "n"]
        )
        return (
            co_rated.groupBy(*self.tally.key)
            .agg(F.sum("n").alias("n"))
            .filter("n != 0")
        )

    def read(self) -> DataFrame:
        return self.similarities.read()


class DailyCharts(StreamJob):
    """Maintain the top-k most rated movies per UTC day, updating them as late events arrive.

    Counts only increase, so a day's new top k follows from its previous top k and the changed counts.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, k: int = TOP_K
    ) -> None:
        super().__init__(spark, folder, k=k)
        self.k = k
        self.charts = self._table("charts", CHART_SCHEMA, ["rated_on"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_rating_upserts(stream)
            .dropDuplicates(["event_id"])
            .groupBy(utc_date("rated_at").alias("rated_on"), "movie_id")
            .agg(
                count("*").alias("n_ratings"),
                avg("rating").alias("mean_rating"),
                count_if(utc_date("received_at") > utc_date("rated_at")).alias(
                    "n_late"
                ),
            )
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        previous_top_k = self.charts.read_matching(batch.select("rated_on")).drop(
            "place"
        )
        candidates = previous_top_k.join(
            batch, ["rated_on", "movie_id"], "left_anti"
        ).unionByName(batch)
        charts = top_k_per_group(
            candidates, "rated_on", [desc("n_ratings"), "movie_id"], self.k
        )
        self.charts.merge(charts, label=label)

    def read(self) -> DataFrame:
        return self.charts.read()


class SessionPairs(StreamJob):
    """Maintain session and user counts for each pair of movies rated in the same session.

    A late event can merge two sessions that were counted separately, so sessions for the batch's
    users are counted before and after the batch, and the delta is added to the stored counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ) -> None:
        super().__init__(spark, folder, gap_seconds=gap_seconds)
        self.gap_seconds = gap_seconds
        self.activity = self._table(
            "activity", ACTIVITY_SCHEMA, [*CELL_KEY, "rated_at"]
        )
        self.pairs = self._table("pairs", SESSION_PAIR_SCHEMA, PAIR_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~col("is_removal")).select(*self.activity.columns)

    def apply(self, batch: DataFrame, label: str) -> None:
        # Update the counts first, because their deltas depend on the pre-batch activity.
        if not self.pairs.has(label):
            self._update_counts(batch, label)
        self.activity.merge(batch.distinct(), label=label)

    def _update_counts(self, batch: DataFrame, label: str) -> None:
        before = self.activity.read_matching(batch.select("user_id"))
        signed_activity = _build_signed_deltas(before.unionByName(batch), before)
        deltas = count_session_pairs(
            signed_activity, ["user_id", "n"], self.gap_seconds
        ).withColumns({"n_sessions": col("n") * col("n_sessions"), "n_users": col("n")})
        add_to_counts(self.pairs, deltas, label)

    def read(self) -> DataFrame:
        return self.pairs.read()
