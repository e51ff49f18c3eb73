"""A user and movie bias model, used as the baseline for rating predictors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from reelkin.defaults import SHRINKAGE
from reelkin.models.factors import RatingMatrix
from reelkin.operators.ratings import filter_finite_ratings
from reelkin.scaling.sizing import collect_scalar


def fit_baseline(
    ratings: DataFrame, iterations: int = 20, damping: float = SHRINKAGE
) -> DataFrame:
    """Model ratings as the global mean plus a movie bias and a user bias.

    Movie and user biases are updated alternately. Each is the sum of its residuals given the other
    side's biases, divided by (rating count + ``damping``). ``baseline`` is the mean plus the bias.
    """
    mean = collect_scalar(filter_finite_ratings(ratings), avg("rating")) or 0.0
    with RatingMatrix(ratings, offsets_only=True) as matrix:
        biases = matrix.fit_offsets(mean, max(1, iterations), damping)
    return biases.withColumn("baseline", mean + col("offset")).drop("offset")
