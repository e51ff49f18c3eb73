"""Basic filters, aggregations and holdout splits for a ratings table."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
)

from reelkin.functions.scalars import is_finite
from reelkin.scaling.sizing import fits_broadcast
from reelkin.sources.scratch import checkpoint, checkpoint_and_clean_shuffles

CELL_KEY = ["user_id", "movie_id"]
CELL_VALUE_COLUMNS = ["n", "total", "squares"]


class HoldoutSplit(NamedTuple):
    """Ratings split into a training set and a held-out test set."""

    training: DataFrame
    test: DataFrame

    def cases(self) -> DataFrame:
        """Return one row per test user, with the movie and its mean rating as ``actual``."""
        return self.test.groupBy(*CELL_KEY).agg(avg("rating").alias("actual"))


def filter_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a finite rating, including zero, negative and duplicate ratings."""
    return ratings.filter(is_finite("rating"))


def to_single_rating_cells(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Convert each finite rating to an unaggregated cell; see :func:`aggregate_rating_cells`."""
    rating = col("rating")
    values = (lit(1).cast("bigint"), rating, rating * rating)
    value_columns = (
        value.alias(name)
        for name, value in zip(CELL_VALUE_COLUMNS, values, strict=True)
    )
    return filter_finite_ratings(ratings).select(*CELL_KEY, *extra_keys, *value_columns)


def aggregate_rating_cells(
    ratings: DataFrame, *extra_keys: str, with_range: bool = False
) -> DataFrame:
    """Aggregate finite ratings by user and movie into ``n``, ``total`` and ``squares``.

    All pairwise sums can be derived from these, so duplicates are counted without joining them.
    ``with_range`` adds the minimum and maximum rating as ``low`` and ``high``.
    """
    aggregates = [F.sum(name).alias(name) for name in CELL_VALUE_COLUMNS]
    if with_range:
        aggregates += [F.min("total").alias("low"), F.max("total").alias("high")]
    return (
        to_single_rating_cells(ratings, *extra_keys)
        .groupBy(*CELL_KEY, *extra_keys)
        .agg(*aggregates)
    )


def get_distinct_interactions(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with a finite rating."""
    return filter_finite_ratings(ratings).select(*CELL_KEY).distinct()


def get_rated_movies(ratings: DataFrame) -> DataFrame:
    """Return the distinct ids of movies with a finite rating."""
    return filter_finite_ratings(ratings).select("movie_id").distinct()


def count_ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Count the finite ratings of each rated movie as ``n_ratings``."""
    return (
        filter_finite_ratings(ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
    )


def count_users(ratings: DataFrame) -> DataFrame:
    """Return a single row with the distinct user count as ``n_users``."""
    return ratings.agg(count_distinct("user_id").alias("n_users"))


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union per-user and per-movie rows into one table keyed by ``side`` and ``entity_id``."""

    def with_entity_key(df: DataFrame, entity_type: str) -> DataFrame:
        key = f"{entity_type}_id"
        other_columns = (column for column in df.columns if column != key)
        return df.select(
            lit(entity_type).alias("side"), col(key).alias("entity_id"), *other_columns
        )

    return with_entity_key(users, "user").unionByName(with_entity_key(movies, "movie"))


def hold_out_latest(ratings: DataFrame, min_movies: int = 5) -> HoldoutSplit:
    """Hold out all rows for the latest rated movie of each user with at least ``min_movies``.

    Null timestamps sort earliest, and ties are resolved in favour of the higher movie id.
    """
    finite_ratings = filter_finite_ratings(ratings)
    holdout_keys = checkpoint_and_clean_shuffles(
        finite_ratings.groupBy(*CELL_KEY)
        .agg(F.max("rated_at").alias("rated_at"))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_movies"),
            F.max(struct("rated_at", "movie_id")).alias("last"),
        )
        .filter(col("n_movies") >= min_movies)
        .select("user_id", "last.movie_id")
    )
    finite_ratings = finite_ratings.select(*CELL_KEY, "rating")
    if fits_broadcast(holdout_keys):
        return HoldoutSplit(
            training=finite_ratings.join(
                broadcast(holdout_keys), CELL_KEY, "left_anti"
            ),
            test=checkpoint(
                finite_ratings.join(broadcast(holdout_keys), CELL_KEY, "left_semi")
            ),
        )
    # Checkpoint the join to avoid reshuffling all ratings on every use.
    flagged = checkpoint_and_clean_shuffles(
        finite_ratings.join(
            holdout_keys.withColumn("is_held", lit(True)), CELL_KEY, "left"
        )
    )
    return HoldoutSplit(
        training=flagged.filter(isnull("is_held")).drop("is_held"),
        test=checkpoint(flagged.filter("is_held").drop("is_held")),
    )
