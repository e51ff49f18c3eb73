"""Similarity to a single anchor movie. Cost is linear, as only pairs with the anchor are built."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, trunc, when

from reelkin.defaults import TOP_K
from reelkin.functions.scalars import nested_literal, utc_date
from reelkin.functions.vectors import dot, unit_vector
from reelkin.operators.pair_rows import PAIR_KEY, alias_for_side, canonicalize_pairs
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import aggregate_rating_cells, to_single_rating_cells
from reelkin.operators.similarity import SUM_COLUMNS, with_pair_cosine, sum_pair_terms
from reelkin.scaling.sizing import materialize_lookup


def lookup_movie(df: DataFrame, movie_id: int) -> DataFrame:
    """Return the rows for one movie; the filter is pushed down to the scan."""
    return df.filter(col("movie_id") == movie_id)


def join_anchor_co_ratings(
    ratings: DataFrame, anchor_id: int, *extra_keys: str
) -> DataFrame:
    """Join each user's rating cell for the anchor (side a) to each of their ratings (side b).

    Only the anchor's duplicate ratings are aggregated. That is enough to prevent join fan-out, and
    the other ratings are not shuffled as long as the anchor's cells can be broadcast.
    """
    anchor_cells = aggregate_rating_cells(lookup_movie(ratings, anchor_id), *extra_keys)
    rating_cells = alias_for_side(to_single_rating_cells(ratings, *extra_keys), "b")
    return materialize_lookup(alias_for_side(anchor_cells, "a")).join(
        rating_cells, "user_id"
    )


def compute_anchor_similarities(
    ratings: DataFrame, anchor_id: int, min_common: int = 1
) -> DataFrame:
    """Compute ``n_common`` and ``cosine`` for each co-rated pair that includes the anchor."""
    pair_stats = (
        canonicalize_pairs(join_anchor_co_ratings(ratings, anchor_id))
        .groupBy(*PAIR_KEY)
        .agg(*sum_pair_terms())
    )
    supported_pairs = pair_stats.filter(col("n_common") >= min_common)
    return with_pair_cosine(supported_pairs).select(*PAIR_KEY, "n_common", "cosine")


def find_nearest_by_ratings(
    ratings: DataFrame, anchor_id: int, k: int = TOP_K, min_common: int = 1
) -> DataFrame:
    """Return the anchor's top ``k`` neighbours by cosine similarity over co-raters."""
    neighbour_id = when(col("movie_a") == anchor_id, col("movie_b")).otherwise(
        col("movie_a")
    )
    pairs = compute_anchor_similarities(ratings, anchor_id, min_common)
    scores = pairs.select(neighbour_id.alias("movie_id"), "n_common", "cosine")
    return top_k(scores, "cosine", "movie_id", k)


def compute_monthly_anchor_history(ratings: DataFrame, anchor_id: int) -> DataFrame:
    """Compute each movie's cumulative similarity to the anchor for every month with new co-ratings.

    A pair of ratings is assigned to the UTC month of the later rating.
    """
    dated_ratings = ratings.filter(col("rated_at").isNotNull())
    dated_ratings = dated_ratings.withColumn(
        "month", trunc(utc_date("rated_at"), "month")
    )
    monthly_stats = (
        join_anchor_co_ratings(dated_ratings, anchor_id, "month")
        .filter(col("movie_b") != anchor_id)
        .groupBy(
            col("movie_b").alias("movie_id"),
            greatest("month_a", "month_b").alias("month_start"),
        )
        .agg(*sum_pair_terms())
    )
    cumulative_window = Window.partitionBy("movie_id").orderBy("month_start")
    cumulative_stats = monthly_stats.select(
        "movie_id",
        "month_start",
        col("n_common").alias("n_new"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in SUM_COLUMNS),
    )
    return with_pair_cosine(cumulative_stats).select(
        "movie_id", "month_start", "n_new", "n_common", "cosine"
    )


def score_against_movie(vectors: DataFrame, anchor_id: int) -> DataFrame:
    """Add the ``cosine`` similarity to the anchor's ``features`` to every row, including its own.

    The anchor's vector is inlined as a literal. Returns an empty DataFrame for an unknown anchor.
    """
    anchor_row = (
        lookup_movie(vectors, anchor_id).select(unit_vector("features")).first()
    )
    anchor_vector = nested_literal(
        anchor_row[0] if anchor_row else None, "array<double>"
    )
    scored = vectors.withColumn("cosine", dot(unit_vector("features"), anchor_vector))
    return scored if anchor_row else scored.limit(0)


def find_nearest_by_features(
    vectors: DataFrame, anchor_id: int, k: int, include_anchor: bool
) -> DataFrame:
    """Return the top ``k`` rows by cosine similarity to the anchor's ``features``."""
    scores = score_against_movie(vectors, anchor_id)
    if not include_anchor:
        scores = scores.filter(col("movie_id") != anchor_id)
    return top_k(
        scores.select("movie_id", "cosine", "features"), "cosine", "movie_id", k
    )
