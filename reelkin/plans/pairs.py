"""Pairwise movie similarity and co-rating queries."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import MIN_COMMON, PAIR_ANCHOR_MOVIE_ID
from reelkin.operators import estimates, similarity
from reelkin.operators.anchor import compute_anchor_similarities, join_anchor_co_ratings
from reelkin.operators.pair_rows import PAIR_KEY, canonicalize_pairs
from reelkin.sources.runs import Run
from reelkin.sources.tables import read_table


def all_pair_similarities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the co-rater cosine and its underlying sums for every co-rated pair."""
    run = Run(spark, output, "all_pair_similarities")
    ratings = run.read_input(data_dir, "ratings")

    def build_similarities() -> DataFrame:
        return similarity.with_pair_cosine(similarity.pair_stats(ratings))

    # The output is several times the size of the ratings, so use a higher-compression codec.
    return run.table("similarities", build_similarities, compression="zstd")


def pair_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, dot product and both sums of squares for every co-rated pair."""
    return similarity.pair_stats(read_table(spark, data_dir, "ratings"))


def supported_pair_cosines(
    spark: SparkSession, data_dir: str, min_common: int = MIN_COMMON
) -> DataFrame:
    """Compute the co-rater cosine for every pair with at least ``min_common`` co-ratings."""
    return similarity.compute_pair_similarities(
        read_table(spark, data_dir, "ratings"), min_common
    )


def supported_pairs_of_anchor(
    spark: SparkSession, data_dir: str, anchor: int = PAIR_ANCHOR_MOVIE_ID
) -> DataFrame:
    """Return pairs that include the anchor and meet minimum support, generating only its pairs."""
    pairs = compute_anchor_similarities(
        read_table(spark, data_dir, "ratings"), anchor, MIN_COMMON
    )
    return pairs.filter(pairs["cosine"].isNotNull())


def anchor_co_ratings(
    spark: SparkSession, data_dir: str, anchor: int = PAIR_ANCHOR_MOVIE_ID
) -> DataFrame:
    """Join each user's ratings of the anchor movie to all of that user's ratings."""
    return join_anchor_co_ratings(read_table(spark, data_dir, "ratings"), anchor)


def ordered_co_ratings(
    spark: SparkSession, data_dir: str, anchor: int = PAIR_ANCHOR_MOVIE_ID
) -> DataFrame:
    """Return the anchor's co-ratings with other movies in canonical order, lower movie id first."""
    return canonicalize_pairs(anchor_co_ratings(spark, data_dir, anchor))


def anchor_pair_terms(
    spark: SparkSession, data_dir: str, anchor: int = PAIR_ANCHOR_MOVIE_ID
) -> DataFrame:
    """Return each user's contribution to the sums of each anchor pair, to explain the scores."""
    by_user_and_pair = ordered_co_ratings(spark, data_dir, anchor).groupBy(
        "user_id", *PAIR_KEY
    )
    return by_user_and_pair.agg(*similarity.sum_pair_terms())


def pearson_pair_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlation, raw and shrunk towards zero, for pairs with enough support."""
    return similarity.pearson_pairs(read_table(spark, data_dir, "ratings"))


def audience_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity and lift between movies' rater sets, ignoring rating values."""
    return similarity.compute_audience_overlaps(read_table(spark, data_dir, "ratings"))


def similarity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cosines before and since 2023 for pairs with enough support, and flag drift."""
    return similarity.compute_similarity_drift(read_table(spark, data_dir, "ratings"))


def approx_column_cosine_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Find pairs with a high cosine over their full rating-matrix columns. A few may be missed."""
    return estimates.find_high_column_cosines(
        read_table(spark, data_dir, "ratings"), threshold
    )


def approx_pair_similarities(
    spark: SparkSession, data_dir: str, min_common: int = 20
) -> DataFrame:
    """Estimate cosines for high-support pairs, avoiding the full cost of the most active users."""
    return estimates.estimate_pair_similarities(
        read_table(spark, data_dir, "ratings"), min_common
    )


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cosine percentiles at each support level, to help choose thresholds."""
    pairs = similarity.compute_pair_similarities(read_table(spark, data_dir, "ratings"))
    return estimates.estimate_cosine_quantiles(pairs)
