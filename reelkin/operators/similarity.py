"""Item-item similarity metrics, computed over the users who rated both movies."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from reelkin.defaults import MIN_COMMON, SHRINKAGE
from reelkin.functions.scalars import round_half_up
from reelkin.operators.cooccurrence import CoRatings, Statistic
from reelkin.operators.pair_rows import PAIR_KEY, attach_to_both
from reelkin.operators.ratings import (
    CELL_KEY,
    CELL_VALUE_COLUMNS,
    count_users,
    filter_finite_ratings,
    aggregate_rating_cells,
    to_single_rating_cells,
)
from reelkin.scaling.sizing import materialize_lookup, semi_join
from reelkin.sources.scratch import checkpoint, checkpoint_and_clean_shuffles

SUM_COLUMNS = ["n_common", "dot", "sq_a", "sq_b"]

# Magnitudes below this are treated as floating-point summation error.
EPSILON = 1e-9

# Centring only needs a typical rating, so a 5% rank error in the median is acceptable.
_MEDIAN_ACCURACY = 20

# For multiples of 0.5 up to this magnitude, sums and their products stay exact over millions
# of raters.
_LARGEST_EXACT_RATING = 16

DRIFT_BOUNDARY = datetime(2023, 1, 1, tzinfo=UTC)


def pair_terms(prefix: str = "") -> dict[str, Column]:
    """Return the contribution of one user's two rating cells to each of :data:`SUM_COLUMNS`.

    ``n_common`` counts pairs of rating rows, ``dot`` sums their products, and ``sq_a`` and
    ``sq_b`` sum each side's squares over those same pairs.
    """

    def multiply(name_a: str, name_b: str) -> Column:
        return col(f"{prefix}{name_a}_a") * col(f"{prefix}{name_b}_b")

    return {
        "n_common": multiply("n", "n"),
        "dot": multiply("total", "total"),
        "sq_a": multiply("squares", "n"),
        "sq_b": multiply("n", "squares"),
    }


def sum_pair_terms() -> list[Column]:
    """Return the aggregate expressions that sum :func:`pair_terms` into :data:`SUM_COLUMNS`."""
    return [F.sum(term).alias(name) for name, term in pair_terms().items()]


def cosine_statistics() -> dict[str, Statistic]:
    """Return the pair sums as statistics for :class:`~reelkin.operators.cooccurrence.CoRatings`."""
    return {name: (F.sum, term) for name, term in pair_terms().items()}


@dataclass(frozen=True)
class RatingVersion:
    """One of several rating tables aggregated jointly; see :func:`build_rating_versions`."""

    prefix: str
    joint_stats: Callable[..., DataFrame]

    def stats(self, min_common: int, within: Sequence[str]) -> DataFrame:
        """Return the :func:`pair_stats` for this version."""
        sums = (col(self.prefix + name).alias(name) for name in SUM_COLUMNS)
        version_stats = self.joint_stats(min_common, *within).select(
            *within, *PAIR_KEY, *sums
        )
        return version_stats.filter(col("n_common") >= max(1, min_common))


Ratings = DataFrame | RatingVersion


def build_rating_versions(*tables: DataFrame) -> list[RatingVersion]:
    """Wrap largely overlapping rating tables so their shared co-ratings are shuffled only once."""
    tables_by_prefix = {f"v{index}_": table for index, table in enumerate(tables)}
    joint_stats = cache(partial(_compute_joint_stats, tables_by_prefix))
    return [RatingVersion(prefix, joint_stats) for prefix in tables_by_prefix]


def _compute_joint_stats(
    tables: Mapping[str, DataFrame], min_common: int, *within: str
) -> DataFrame:
    """Compute prefixed :data:`SUM_COLUMNS` for pairs that may reach ``min_common`` in any table."""
    keys = [*CELL_KEY, *within]
    version_cells = []
    statistics = {}
    for prefix, table in tables.items():
        version_cells.append(
            to_single_rating_cells(table, *within).toDF(
                *keys, *(prefix + n for n in CELL_VALUE_COLUMNS)
            )
        )
        terms = pair_terms(prefix)
        for name, term in terms.items():
            statistics[prefix + name] = F.sum, when(terms["n_common"] > 0, term)
    value_columns = [prefix + name for prefix in tables for name in CELL_VALUE_COLUMNS]
    cells = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), version_cells)
        .groupBy(*keys)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in value_columns))
        .withColumn("n", greatest(lit(0), *(f"{prefix}n" for prefix in tables)))
    )
    # Using each cell's maximum count gives an upper bound on a pair's support in any table.
    statistics["n_common"] = F.sum, pair_terms()["n_common"]
    return checkpoint_and_clean_shuffles(
        CoRatings(cells, statistics, within).supported_pairs(min_common)
    )


def pair_stats(
    ratings: Ratings, min_common: int = 1, within: Sequence[str] = ()
) -> DataFrame:
    """Compute :data:`SUM_COLUMNS` per ``within`` group for pairs that meet the minimum support."""
    if isinstance(ratings, RatingVersion):
        return ratings.stats(min_common, within)
    cells = aggregate_rating_cells(ratings, *within)
    return CoRatings(cells, cosine_statistics(), within).supported_pairs(min_common)


def compute_stats_for_pairs(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute :data:`SUM_COLUMNS` for the co-rated pairs in ``pairs``."""
    return CoRatings(aggregate_rating_cells(ratings), cosine_statistics()).listed_pairs(
        pairs
    )


def with_pair_cosine(stats: DataFrame) -> DataFrame:
    """Add ``cosine``, computed from :data:`SUM_COLUMNS`; it is null if either side is all zeros.

    Both norms cover the co-raters only, so a single co-rater with positive ratings gives 1.
    """
    cosine = try_divide("dot", sqrt(col("sq_a") * col("sq_b")))
    return stats.withColumn("cosine", cosine)


def compute_pair_similarities(
    ratings: Ratings, min_common: int = 1, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_common`` and ``cosine`` for pairs with enough support and a non-null cosine."""
    return _compute_non_null_cosines(pair_stats(ratings, min_common, within), within)


def compute_bidirectional_similarities(ratings: DataFrame) -> DataFrame:
    """Return :func:`compute_pair_similarities` in both directions, to rank without reshuffling."""
    co_ratings = CoRatings(aggregate_rating_cells(ratings), cosine_statistics())
    return _compute_non_null_cosines(co_ratings.all_pairs_both_ways())


def _compute_non_null_cosines(
    stats: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    scored = with_pair_cosine(stats)
    return scored.filter(col("cosine").isNotNull()).select(
        *within, *PAIR_KEY, "n_common", "cosine"
    )


def compute_adjusted_cosines(
    ratings: DataFrame, min_common: int = MIN_COMMON
) -> DataFrame:
    """Mean-centre each user's ratings and return the pairs with a positive cosine as ``score``."""
    finite_ratings = filter_finite_ratings(ratings)
    user_means = materialize_lookup(
        finite_ratings.groupBy("user_id").agg(avg("rating").alias("mean"))
    )
    centred = finite_ratings.join(user_means, "user_id").withColumn(
        "rating", col("rating") - col("mean")
    )
    return (
        with_pair_cosine(pair_stats(centred, min_common))
        .filter(
            (col("sq_a") > EPSILON)
            & (col("sq_b") > EPSILON)
            & (round_half_up("cosine") > 0)
        )
        .select(*PAIR_KEY, "n_common", col("cosine").alias("score"))
    )


def pearson_pairs(
    ratings: DataFrame, min_common: int = MIN_COMMON, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Compute raw and shrunk Pearson correlations over co-ratings for pairs with enough support.

    The correlation is null if either side is constant. Small multiples of 0.5 sum exactly. Movies
    with any other rating are median-centred first to limit precision loss. Rounding can still leave
    a constant side with non-zero variance, so in that case its min and max ratings are compared.
    """
    valid_ratings = filter_finite_ratings(ratings).filter(col("movie_id").isNotNull())
    rating = col("rating")
    is_exact = (F.abs(rating) <= _LARGEST_EXACT_RATING) & (rating % 0.5 == 0)
    inexact_movies = checkpoint(
        valid_ratings.filter(~is_exact).select("movie_id").distinct()
    )
    has_inexact = not inexact_movies.isEmpty()
    cells = aggregate_rating_cells(
        (
            _centre_on_medians(valid_ratings, inexact_movies)
            if has_inexact
            else valid_ratings
        ),
        with_range=has_inexact,
    )
    statistics = cosine_statistics()
    has_variance = lit(True)
    for side, other_side in ("ab", "ba"):
        statistics[f"sum_{side}"] = F.sum, col(f"total_{side}") * col(f"n_{other_side}")
        if has_inexact:
            statistics[f"low_{side}"] = F.min, col(f"low_{side}")
            statistics[f"high_{side}"] = F.max, col(f"high_{side}")
            has_variance &= col(f"low_{side}") < col(f"high_{side}")
    n = col("n_common")
    sum_a = col("sum_a")
    sum_b = col("sum_b")
    variance_product = (n * col("sq_a") - sum_a * sum_a) * (
        n * col("sq_b") - sum_b * sum_b
    )
    correlation = when(
        has_variance & (variance_product > 0),
        (n * col("dot") - sum_a * sum_b) / sqrt(variance_product),
    )
    return (
        CoRatings(cells, statistics)
        .supported_pairs(min_common)
        .select(
            *PAIR_KEY,
            n,
            when(F.abs(correlation) < EPSILON, 0.0)
            .otherwise(correlation)
            .alias("correlation"),
        )
        .withColumn("shrunk", col("correlation") * n / (n + shrinkage))
    )


def _centre_on_medians(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Median-centre the ratings of ``movies``; each needs one quantile sketch per input split."""
    median = percentile_approx("rating", 0.5, _MEDIAN_ACCURACY).alias("median")
    medians = materialize_lookup(
        semi_join(ratings, movies).groupBy("movie_id").agg(median)
    )
    centred = col("rating") - coalesce("median", lit(0))
    return ratings.join(medians, "movie_id", "left").withColumn("rating", centred)


def compute_audience_overlaps(
    ratings: DataFrame, min_common: int = MIN_COMMON
) -> DataFrame:
    """Compute Jaccard similarity and lift between movie audiences, ignoring rating values."""
    interactions = checkpoint(ratings.select(*CELL_KEY).distinct())
    n_users = count_users(interactions).first().n_users
    co_ratings = CoRatings(
        interactions.withColumn("n", lit(1)), {"n_common": (F.sum, lit(1))}
    )
    overlaps = co_ratings.supported_pairs(min_common).withColumnRenamed(
        "n_common", "n_both"
    )
    audience_sizes = interactions.groupBy("movie_id").agg(count("*").alias("n"))
    n_both, n_a, n_b = (col(name).cast("double") for name in ("n_both", "n_a", "n_b"))
    return attach_to_both(overlaps, audience_sizes).select(
        *PAIR_KEY,
        "n_both",
        "n_a",
        "n_b",
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both * n_users / (n_a * n_b)).alias("lift"),
    )


def compute_similarity_drift(
    ratings: DataFrame,
    boundary: datetime = DRIFT_BOUNDARY,
    tolerance: float = 0.05,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Compare each pair's cosine before ``boundary`` with its cosine at or after ``boundary``."""
    timestamped = ratings.filter(col("rated_at").isNotNull())
    timestamped = timestamped.withColumn("is_after", col("rated_at") >= lit(boundary))

    def get_period_value(column: str, is_after: bool) -> Column:
        return F.max(when(col("is_after") == is_after, col(column)))

    drift = round_half_up(F.abs(col("cosine_after") - col("cosine_before")))
    return (
        compute_pair_similarities(timestamped, min_common, within=["is_after"])
        .groupBy(*PAIR_KEY)
        .agg(
            get_period_value("n_common", False).alias("n_before"),
            get_period_value("n_common", True).alias("n_after"),
            get_period_value("cosine", False).alias("cosine_before"),
            get_period_value("cosine", True).alias("cosine_after"),
        )
        .dropna(subset=["n_before", "n_after"])
        .withColumn("drifted", drift > tolerance)
    )
