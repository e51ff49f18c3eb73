"""Neighbour ranking by logistic regression on several similarity features."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
)

from reelkin.defaults import TOP_K, MIN_COMMON, RANK
from reelkin.functions.scalars import round_half_up
from reelkin.operators.catalog import filter_valid_vectors
from reelkin.operators.changes import get_latest_rating_events
from reelkin.operators.neighbours import (
    rank_neighbours,
    with_genre_cosine,
    with_vector_cosine,
)
from reelkin.operators.pair_rows import make_pair_key
from reelkin.operators.ratings import (
    CELL_KEY,
    filter_finite_ratings,
    aggregate_rating_cells,
)
from reelkin.operators.similarity import compute_pair_similarities
from reelkin.scaling.sizing import semi_join
from reelkin.scaling.skew import grid_join
from reelkin.sources.scratch import checkpoint

SIMILARITY_COLUMNS = ["cosine", "vector_cosine", "genre_cosine"]
FEATURE_COLUMNS = [*SIMILARITY_COLUMNS, "log_support"]

LIKED_RATING = 4.0

# One in this many users, selected by hash, is held out for the test set.
TEST_STRIDE = 5

# Scores are rounded to this many decimal places to bound the number of points on the ROC curve.
_CURVE_DECIMALS = 4


def build_pair_features(
    ratings: DataFrame,
    movies: DataFrame,
    vectors: DataFrame,
    min_common: int = MIN_COMMON,
    vector_dim: int = RANK,
) -> DataFrame:
    """Build :data:`FEATURE_COLUMNS` for pairs with enough support; missing vectors or genres give 0."""
    valid_vectors = filter_valid_vectors(vectors, vector_dim)
    pairs = with_vector_cosine(
        compute_pair_similarities(ratings, min_common), valid_vectors
    )
    pair_features = with_genre_cosine(pairs, movies).withColumn(
        "log_support", log("n_common")
    )
    return pair_features.fillna(0.0, ["vector_cosine"])


def build_pair_labels(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Count, per pair, the users who liked one movie and then rated the other for the first time.

    ``label`` is 1 if they also liked the second movie, and ``weight`` is the user count. Labels
    come only from ``events``, so they cannot leak into features computed from ``ratings``.
    """
    new_ratings = checkpoint(
        filter_finite_ratings(get_latest_rating_events(events)).select(
            *CELL_KEY, "rating"
        )
    )
    history = checkpoint(
        aggregate_rating_cells(semi_join(ratings, new_ratings.select("user_id")))
    )
    liked = history.filter(col("total") / col("n") >= LIKED_RATING)
    liked = liked.select("user_id", col("movie_id").alias("liked_id"))
    first_ratings = checkpoint(new_ratings.join(history, CELL_KEY, "left_anti"))
    return (
        grid_join(liked, first_ratings, ["user_id"], "liked_id", "movie_id")
        .groupBy(
            *make_pair_key("liked_id", "movie_id"),
            (col("rating") >= LIKED_RATING).cast("double").alias("label"),
            (pmod(xxhash64("user_id"), lit(TEST_STRIDE)) == 0).alias("is_test"),
        )
        .agg(count("*").alias("weight"))
    )


@dataclass(frozen=True)
class NeighbourRanker:
    """A logistic model of whether a user who liked one movie of a pair will like the other."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame) -> "NeighbourRanker":
        """Fit on labelled examples; fall back to equal similarity weights if a class is missing."""
        if examples.select("label").distinct().count() < 2:
            return cls(dict.fromkeys(SIMILARITY_COLUMNS, 1.0), 0.0)
        features = array_to_vector(array(*FEATURE_COLUMNS))
        classifier = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50)
        model = classifier.fit(examples.withColumn("features", features))
        return cls(
            dict(zip(FEATURE_COLUMNS, model.coefficients.tolist(), strict=True)),
            model.intercept,
        )

    def score(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (weight * col(feature) for feature, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def neighbours(self, pair_features: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return each movie's top ``k`` neighbours by ``score``."""
        scored = pair_features.withColumn("score", self.score()).drop("log_support")
        return rank_neighbours(scored, "score", k)

    def areas_under_curve(self, examples: DataFrame) -> dict[str, float | None]:
        """Compute the ROC AUC of the model's ``score`` and of each similarity in a single pass."""
        score_columns = ["score", *SIMILARITY_COLUMNS]
        n_positives = F.sum(col("weight") * col("label"))
        positives = col("liked")
        negatives = col("others")
        cumulative_negatives = F.sum(negatives).over(
            Window.partitionBy("signal").orderBy("value")
        )
        auc_scores = (
            examples.withColumn("score", self.score())
            .unpivot(["label", "weight"], score_columns, "signal", "value")
            .groupBy("signal", round_half_up("value", _CURVE_DECIMALS).alias("value"))
            .agg(
                n_positives.alias("liked"),
                (F.sum("weight") - n_positives).alias("others"),
            )
            .withColumn("beaten", cumulative_negatives - negatives / 2)
            .groupBy("signal")
            .agg(
                try_divide(
                    F.sum(positives * col("beaten")),
                    F.sum(positives) * F.sum(negatives),
                )
            )
        )
        return {**dict.fromkeys(score_columns), **dict(auc_scores.collect())}
