"""Genre feature and statistics queries over the movie catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import TOP_K
from reelkin.functions.genres import multi_hot, split_genres
from reelkin.operators import genre_stats
from reelkin.operators.catalog import (
    assign_genre_indices,
    aggregate_genre_occurrences,
    encode_genre_features,
    build_genre_vocabulary,
)
from reelkin.sources.tables import read_table, read_tables


def genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog row with its genres split into an array."""
    return read_table(spark, data_dir, "movies").withColumn(
        "genres", split_genres("genres")
    )


def genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each catalog row against the catalog's genre vocabulary."""
    vocabulary = build_genre_vocabulary(read_table(spark, data_dir, "movies"))
    features_col = multi_hot("genres", vocabulary).alias("features")
    return genre_lists(spark, data_dir).select("movie_id", "title", features_col)


def genre_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one multi-hot vector per movie, combining the genres of all its catalog rows."""
    movies = read_table(spark, data_dir, "movies")
    return encode_genre_features(movies, build_genre_vocabulary(movies))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog genre with its feature index and movie count."""
    return assign_genre_indices(
        aggregate_genre_occurrences(read_table(spark, data_dir, "movies"))
    )


def genre_top_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Return the top-rated movies per genre, the fallback when there are no neighbours to show."""
    return genre_stats.rank_movies_per_genre(
        *read_tables(spark, data_dir, "ratings", "movies"), k
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's preference profile in the same genre feature space as the movies."""
    return genre_stats.build_user_genre_profiles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and estimate distinct raters by genre and year, including totals."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return genre_stats.estimate_audience_by_genre_and_year(ratings, movies)
