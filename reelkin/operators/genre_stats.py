"""Rating aggregates by genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    year,
)

from reelkin.defaults import TOP_K, SHRINKAGE
from reelkin.functions.scalars import utc_date
from reelkin.operators.catalog import deduplicate_movies, get_movie_genres
from reelkin.operators.ranking import ranking_order, top_k_per_group
from reelkin.operators.ratings import filter_finite_ratings
from reelkin.scaling.sizing import materialize_lookup, collect_scalar
from reelkin.sources.scratch import checkpoint

# Sketches with 2^14 buckets count distinct values with a standard error below 1%.
_SKETCH_BITS = 14


def _explode_genres_with_total(df: DataFrame) -> DataFrame:
    """Explode ``genres``, adding one row with a null ``genre`` per input row for the total."""
    genres = array_append(coalesce("genres", array()), lit(None).cast("string"))
    return df.select("*", explode(genres).alias("genre"))


def rank_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_K, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Return the top ``k`` movies per genre by mean rating, shrunk towards the global mean."""
    movie_stats = checkpoint(
        filter_finite_ratings(ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("total"))
    )
    global_mean = (
        collect_scalar(movie_stats, F.sum("total") / F.sum("n_ratings")) or 0.0
    )
    score = (col("total") + shrinkage * global_mean) / (col("n_ratings") + shrinkage)
    scores = movie_stats.join(deduplicate_movies(movies), "movie_id").select(
        explode("genres").alias("genre"),
        "movie_id",
        "title",
        "n_ratings",
        score.alias("score"),
    )
    return top_k_per_group(scores, "genre", ranking_order("score", "movie_id"), k)


def build_user_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, mean rating and share of the user's ratings per user and genre."""
    with_genres = filter_finite_ratings(ratings).join(
        materialize_lookup(get_movie_genres(movies)), "movie_id", "left"
    )
    # The total row has the user's largest count, and a user has at most one row per genre.
    user_total = F.max("n_ratings").over(Window.partitionBy("user_id"))
    return (
        _explode_genres_with_total(with_genres)
        .groupBy("user_id", "genre")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))
        .withColumn("share", col("n_ratings") / user_total)
        .filter(col("genre").isNotNull())
    )


def estimate_audience_by_genre_and_year(
    ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute exact rating counts and approximate distinct raters per genre and UTC year.

    A null genre or year marks the total over that dimension. HyperLogLog sketches are shuffled
    instead of user ids, and the totals over all years are unions of the yearly sketches.
    """
    movie_genres = materialize_lookup(
        get_movie_genres(movies).filter(size("genres") > 0)
    )
    with_genres = (
        filter_finite_ratings(ratings)
        .filter(col("rated_at").isNotNull())
        .join(movie_genres, "movie_id")
    )
    yearly = (
        _explode_genres_with_total(
            with_genres.withColumn("rated_year", year(utc_date("rated_at")))
        )
        .groupBy("genre", "rated_year")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("raters"),
        )
    )
    return yearly.groupingSets(
        [["genre", "rated_year"], ["genre"]], "genre", "rated_year"
    ).agg(
        F.sum("n").alias("n_ratings"),
        hll_sketch_estimate(hll_union_agg("raters")).alias("n_users"),
    )
