"""Data quality checks to run on the inputs before a long job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    min_by,
    size,
    try_divide,
    when,
)

from reelkin.defaults import RANK, RATING_SCALE
from reelkin.functions.scalars import is_finite
from reelkin.functions.vectors import vector_status
from reelkin.operators.catalog import get_movie_genres
from reelkin.operators.ratings import CELL_KEY, aggregate_rating_cells
from reelkin.scaling.ordering import with_running_totals
from reelkin.scaling.sizing import collect_scalar
from reelkin.sources.scratch import checkpoint

# Counts a user's row pairs that span different movies, given the row count n of each cell.
# The squares are decimals because they overflow 64 bits long before their difference does.
_ROW_PAIR_COUNT_EXPR = "(sum(n)::decimal(18) * sum(n) - sum(n::decimal(18) * n)) div 2"


def audit_files(parsed_lines: DataFrame) -> DataFrame:
    """Count the malformed, out-of-range and duplicate rating lines in each file.

    A line is a duplicate if an earlier line, in any file, has the same user and movie.
    """
    is_out_of_range = ~col("rating").between(*RATING_SCALE)
    cell_counts = checkpoint(
        parsed_lines.groupBy("file_name", *CELL_KEY).agg(
            count("*").alias("n"),
            F.min("line_id").alias("line_id"),
            count_if(is_out_of_range).alias("n_off_scale"),
        )
    )
    is_malformed = col("user_id").isNull()
    first_occurrence_counts = (
        cell_counts.filter(~is_malformed)
        .groupBy(*CELL_KEY)
        .agg(min_by("file_name", "line_id").alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("n_originals"))
    )
    file_stats = cell_counts.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        F.sum(when(is_malformed, col("n")).otherwise(0)).alias("n_malformed"),
        F.min(when(is_malformed, col("line_id"))).alias("first_malformed"),
        count_distinct("user_id").alias("n_users"),
        F.sum("n_off_scale").alias("n_off_scale"),
    )
    n_duplicates = col("n_lines") - col("n_malformed") - coalesce("n_originals", lit(0))
    joined = file_stats.join(first_occurrence_counts, "file_name", "left")
    return joined.select(*file_stats.columns, n_duplicates.alias("n_repeats"))


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row of size metrics for the rating matrix, including the all-pairs workload."""
    cell_counts = checkpoint(
        ratings.groupBy(*CELL_KEY).agg(
            count("*").alias("n_rows"), count_if(is_finite("rating")).alias("n")
        )
    )
    per_user = cell_counts.groupBy("user_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("by_user"),
        count_if(col("n") > 0).alias("n_cells"),
        expr(_ROW_PAIR_COUNT_EXPR).alias("n_row_pairs"),
    )
    per_movie = cell_counts.groupBy("movie_id").agg(F.sum("n").alias("by_movie"))
    n_users, n_movies = (count_if(col(name) > 0) for name in ("by_user", "by_movie"))
    profile = per_user.unionByName(per_movie, allowMissingColumns=True).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("by_user").alias("n_ratings"),
        n_users.alias("n_users"),
        n_movies.alias("n_movies"),
        F.sum("n_cells").alias("n_cells"),
        try_divide(F.sum("n_cells"), n_users.cast("double") * n_movies).alias(
            "density"
        ),
        F.max("by_user").alias("max_user_ratings"),
        F.max("by_movie").alias("max_movie_ratings"),
        F.sum("n_row_pairs").alias("n_row_pairs"),
    )
    return profile.fillna(0, profile.drop("density").columns)


def rank_raters(ratings: DataFrame, min_flat_ratings: int = 10) -> DataFrame:
    """Rank all users by co-rating pair count and flag those whose ratings are all identical."""
    is_flat = (F.sum("n") >= min_flat_ratings) & (F.min("low") == F.max("high"))
    user_stats = checkpoint(
        aggregate_rating_cells(ratings, with_range=True)
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            expr(_ROW_PAIR_COUNT_EXPR).alias("n_row_pairs"),
            is_flat.alias("is_flat"),
        )
    )
    total_pairs = collect_scalar(user_stats, F.sum("n_row_pairs")) or 0
    order = [desc("n_row_pairs"), "user_id"]
    ranked = with_running_totals(
        user_stats, order, place=lit(1), pairs_so_far=col("n_row_pairs")
    )
    share = try_divide("pairs_so_far", lit(total_pairs)).alias("cumulative_share")
    return ranked.select(
        "user_id", "place", "n_ratings", "n_row_pairs", share, "is_flat"
    )


def audit_movie_coverage(
    ratings: DataFrame, movies: DataFrame, vectors: DataFrame, dimension: int = RANK
) -> DataFrame:
    """Report rating, catalog and vector coverage for every movie in any of the three tables."""
    rater_id = when(is_finite("rating"), col("user_id"))
    rating_counts = ratings.groupBy("movie_id").agg(
        count(rater_id).alias("n_ratings"), count_distinct(rater_id).alias("n_raters")
    )
    catalog_counts = movies.groupBy("movie_id").agg(
        count("*").alias("n_catalog_rows"), count_distinct("title").alias("n_titles")
    )
    n_genres = size("genres").cast("bigint").alias("n_genres")
    statuses = vectors.select(
        "movie_id", vector_status("features", dimension).alias("vector_state")
    )
    return (
        rating_counts.join(catalog_counts, "movie_id", "full")
        .join(get_movie_genres(movies).select("movie_id", n_genres), "movie_id", "left")
        .join(statuses, "movie_id", "full")
        .fillna(0)
        .fillna("missing")
    )
