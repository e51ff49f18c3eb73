"""Approximations that are much cheaper to compute than the exact pair tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    rint,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from reelkin.operators.cooccurrence import CoRatings
from reelkin.operators.pair_rows import PAIR_KEY
from reelkin.operators.ratings import CELL_KEY, aggregate_rating_cells
from reelkin.operators.similarity import cosine_statistics, with_pair_cosine, pair_terms
from reelkin.scaling.sizing import materialize_lookup, collect_scalar
from reelkin.sources.scratch import checkpoint

_HASH_RANGE = 2**53

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# Target number of sampled heavy co-raters per pair, on average.
_SAMPLES_PER_PAIR = 200

# At this probability, fewer than 2% of the pairs with 30 co-raters have none of them sampled.
_MIN_SAMPLING_PROBABILITY = 1 / 8

# An estimate is accepted if this many standard errors fit within the count and cosine tolerances.
_STANDARD_ERRORS = 2.5
_COUNT_ERROR = 0.25
_COSINE_ERROR = 0.02


def _user_hash_fraction() -> Column:
    """Hash each user to a deterministic value in [0, 1)."""
    return pmod(xxhash64("user_id"), lit(_HASH_RANGE)) / _HASH_RANGE


def find_high_column_cosines(
    ratings: DataFrame, threshold: float = 0.3, sketch_size: int = 128
) -> DataFrame:
    """Find pairs whose full columns of mean ratings have a cosine of at least ``threshold``.

    Candidates come from threshold sampling (Daliri et al., "Sampling Methods for Inner Product
    Sketching", 2024). Each user is hashed to [0, 1), and a normalized column keeps an entry ``x``
    if the hash is below ``sketch_size * x**2``. That leaves about ``sketch_size`` entries per
    movie, regardless of its rater count. A pair can be missed only if its unbiased estimate from
    these entries falls below half the threshold. Candidates are then scored exactly.
    """
    means = aggregate_rating_cells(ratings).select(
        *CELL_KEY, (col("total") / col("n")).alias("x")
    )
    means = checkpoint(means.filter(col("x") != 0))
    norms = materialize_lookup(
        means.groupBy("movie_id").agg(sqrt(F.sum(F.pow("x", 2))).alias("norm"))
    )
    normalized = means.join(norms, "movie_id").select(
        *CELL_KEY, try_divide("x", "norm").alias("x")
    )

    sketches = normalized.filter(
        _user_hash_fraction() < sketch_size * col("x") * col("x")
    )
    x_a, x_b = col("x_a"), col("x_b")
    inclusion_prob = least(lit(1.0), sketch_size * x_a * x_a, sketch_size * x_b * x_b)
    estimates = CoRatings(
        sketches, {"estimate": (F.sum, x_a * x_b / inclusion_prob)}
    ).all_pairs()
    candidates = estimates.filter(col("estimate") >= threshold / 2)

    scored = CoRatings(normalized, {"cosine": (F.sum, x_a * x_b)}).listed_pairs(
        candidates
    )
    return scored.filter(col("cosine") >= threshold)


def sample_heavy_raters(
    ratings: DataFrame, min_common: int, heavy_movies: int
) -> DataFrame:
    """Return checkpointed cells with a ``weight``, for the movies that can reach ``min_common``.

    Users who rated more than ``heavy_movies`` of these movies are sampled at the lowest rate that
    leaves the average pair enough heavy co-raters. Sampled heavy raters get an inverse probability
    weight and unsampled ones get 0. All other users get a weight of 1.
    """
    cells = checkpoint(aggregate_rating_cells(ratings))
    max_repeats = materialize_lookup(
        cells.filter("n > 1").groupBy("user_id").agg(F.max("n").alias("most"))
    )
    max_support = F.sum(col("n") * coalesce("most", lit(1))).alias("reach")
    support_bounds = (
        cells.join(max_repeats, "user_id", "left").groupBy("movie_id").agg(max_support)
    )
    eligible_movies = materialize_lookup(
        support_bounds.filter(col("reach") >= min_common).select("movie_id")
    )
    cells = cells.join(eligible_movies, "movie_id", "left_semi")

    n_rated = col("count")
    heavy_raters = materialize_lookup(
        cells.groupBy("user_id").count().filter(n_rated > heavy_movies)
    )
    n_co_ratings = collect_scalar(heavy_raters, F.sum(n_rated / 2 * (n_rated - 1))) or 1
    target_prob = (
        _SAMPLES_PER_PAIR * math.comb(eligible_movies.count(), 2) / n_co_ratings
    )
    sampling_prob = min(1.0, max(_MIN_SAMPLING_PROBABILITY, target_prob))
    weight = (
        when(n_rated.isNull(), 1.0)
        .when(_user_hash_fraction() < sampling_prob, 1 / sampling_prob)
        .otherwise(0.0)
    )
    return checkpoint(
        cells.join(heavy_raters, "user_id", "left")
        .withColumn("weight", weight)
        .drop(n_rated)
    )


def estimate_pair_similarities(
    ratings: DataFrame, min_common: int = 20, heavy_movies: int = 200
) -> DataFrame:
    """Return ``est_common`` and ``est_cosine`` for the pairs estimated to reach ``min_common``.

    Pairs are generated only from the users kept by :func:`sample_heavy_raters`. Each pair's
    sampling error is estimated along with its sums. If the error could exceed 25% of the count or
    0.02 in the cosine, the pair is recomputed exactly.
    """
    cells = sample_heavy_raters(ratings, min_common, heavy_movies)
    statistics = cosine_statistics()
    all_co_ratings = CoRatings(cells.drop("weight"), statistics)
    max_weight, n_skipped = cells.agg(
        F.max("weight"), count_if(col("weight") == 0)
    ).first()
    if not n_skipped or max_weight <= 1:
        pair_stats = all_co_ratings.supported_pairs(min_common)
    else:
        user_weight = col("weight_a")
        n_common = col("n_common")
        weighted = {
            name: (F.sum, user_weight * term) for name, term in pair_terms().items()
        }
        weighted["variance"] = F.sum, user_weight * (user_weight - 1) * F.pow(
            pair_terms()["n_common"], 2
        )
        sampled = CoRatings(cells.filter(col("weight") > 0), weighted).all_pairs()
        # Assume one extra heavy co-rater, since a pair may have some even if none was sampled.
        rel_error = (
            _STANDARD_ERRORS
            * sqrt(col("variance") + max_weight * (max_weight - 1))
            / n_common
        )
        is_reliable = (rel_error <= _COUNT_ERROR) & (
            rel_error * (1 - F.pow("cosine", 2)) <= _COSINE_ERROR
        )
        sampled = checkpoint(
            with_pair_cosine(sampled).withColumn(
                "is_sure", is_reliable.eqNullSafe(True)
            )
        )
        recomputed = all_co_ratings.listed_pairs(sampled.filter(~col("is_sure")))
        pair_stats = recomputed.unionByName(
            sampled.filter("is_sure").select(*recomputed.columns)
        )
    scored = with_pair_cosine(pair_stats.filter(col("n_common") >= min_common))
    return scored.filter(col("cosine").isNotNull()).select(
        *PAIR_KEY,
        rint("n_common").cast("bigint").alias("est_common"),
        col("cosine").alias("est_cosine"),
    )


def estimate_cosine_quantiles(
    similarities: DataFrame,
    support_bounds: Sequence[int] = (1, 2, 5, 20, 100),
    percentiles: Sequence[int] = (1, 10, 50, 90, 99),
) -> DataFrame:
    """Compute approximate cosine percentiles per support bucket; only sketches are shuffled."""
    bucket_cases = (
        when(col("n_common") >= low, low)
        for low in sorted(support_bounds, reverse=True)
    )
    cosines = percentile_approx(
        "cosine", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        similarities.filter(col("n_common") >= min(support_bounds))
        .groupBy(coalesce(*bucket_cases).alias("min_support"))
        .agg(count("*").alias("n_pairs"), cosines.alias("cosines"))
        .select("*", posexplode("cosines").alias("position", "cosine"))
        .withColumn("pct", get(lit(list(percentiles)), col("position")))
        .select("min_support", "pct", "n_pairs", "cosine")
    )
