"""Models that impute missing catalog data: vectors from genres, and genres from vectors."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    transform,
    when,
)

from reelkin.defaults import RANK
from reelkin.functions.genres import multi_hot
from reelkin.functions.scalars import nested_literal
from reelkin.functions.vectors import dot, unit_vector
from reelkin.models.least_squares import fit_linear_map
from reelkin.operators.catalog import (
    get_movie_genres,
    filter_valid_vectors,
    build_genre_vocabulary,
)
from reelkin.scaling.sizing import collect_model
from reelkin.sources.scratch import checkpoint

# Movies whose id is a multiple of this are held out as the genre model's test set.
TEST_STRIDE = 5


def predict_vectors_from_genres(
    movies: DataFrame, vectors: DataFrame, ridge_penalty: float = 1.0, width: int = RANK
) -> DataFrame:
    """Predict ``features`` for catalog movies without a valid vector.

    Fits a ridge regression of the other movies' vectors on multi-hot genres and an intercept.
    """
    inputs = array_append(multi_hot("genres", build_genre_vocabulary(movies)), lit(1.0))
    targets = filter_valid_vectors(vectors, width).withColumnRenamed(
        "features", "targets"
    )
    examples = checkpoint(
        get_movie_genres(movies)
        .join(targets, "movie_id", "left")
        .select("movie_id", inputs.alias("inputs"), "targets")
    )
    has_vector = col("targets").isNotNull()
    weights = fit_linear_map(examples.filter(has_vector), ridge_penalty)
    if weights is None:
        features = array_repeat(lit(0.0), width)
    else:
        weight_rows = nested_literal(weights.tolist(), "array<array<double>>")
        features = transform(weight_rows, lambda row: dot(row, "inputs"))
    return examples.filter(~has_vector).select("movie_id", features.alias("features"))


def predict_genres_from_vectors(
    movies: DataFrame, vectors: DataFrame, width: int = RANK
) -> DataFrame:
    """Predict ``genre`` for movies with a valid vector using multinomial logistic regression.

    Rows with ``role`` 'untagged' are suggestions for movies without genres. Rows with role 'test'
    are labelled movies held out of training, for estimating the accuracy of those suggestions.
    """
    role = (
        when(coalesce(array_size("genres"), lit(0)) == 0, "untagged")
        .when(col("movie_id") % TEST_STRIDE == 0, "test")
        .otherwise("training")
    )
    dataset = checkpoint(
        filter_valid_vectors(vectors, width)
        .join(get_movie_genres(movies), "movie_id", "left")
        .withColumns(
            {"features": array_to_vector(unit_vector("features")), "role": role}
        )
    )
    is_training = col("role") == "training"
    train_df = dataset.filter(is_training).select(
        "features", explode("genres").alias("genre")
    )
    genre_rows = collect_model(train_df.select("genre").distinct(), "genres")
    genres = sorted(row.genre for row in genre_rows)
    predictions = _classify_genres(dataset.filter(~is_training), train_df, genres)
    genre = get(nested_literal(genres, "array<string>"), col("prediction").cast("int"))
    return predictions.select("movie_id", "role", genre.alias("genre"))


def _classify_genres(
    df: DataFrame, train_df: DataFrame, genres: list[str]
) -> DataFrame:
    """Add a ``prediction`` column with the index in ``genres`` of each row's most likely genre."""
    if len(genres) < 2:
        return df.withColumn("prediction", lit(0))
    label = array_position(nested_literal(genres, "array<string>"), col("genre")) - 1
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    return classifier.fit(train_df.withColumn("label", label)).transform(df)
