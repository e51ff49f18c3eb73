"""Queries on the stored movie vectors."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import LIST_ANCHOR_MOVIE_ID, TOP_K
from reelkin.models.content import (
    predict_genres_from_vectors,
    predict_vectors_from_genres,
)
from reelkin.operators.anchor import (
    lookup_movie,
    find_nearest_by_features,
    score_against_movie,
)
from reelkin.operators.catalog import (
    attach_titles,
    attach_titles_to_top_k,
    filter_valid_vectors,
)
from reelkin.operators.neighbours import with_vector_cosine
from reelkin.plans.pairs import supported_pair_cosines
from reelkin.search.movies import copy_groups, diverse_movies, nearest_movies
from reelkin.sources.tables import read_table, read_tables

ANCHOR_LIST_COLUMNS = ["anchor_id", "place", "movie_id", "cosine"]


def anchor_vector(
    spark: SparkSession, data_dir: str, anchor: int = LIST_ANCHOR_MOVIE_ID
) -> DataFrame:
    """Return the stored vector of the anchor movie."""
    return lookup_movie(read_table(spark, data_dir, "movie_vectors"), anchor)


def cosines_to_anchor(
    spark: SparkSession, data_dir: str, anchor: int = LIST_ANCHOR_MOVIE_ID
) -> DataFrame:
    """Compute the cosine similarity between each stored vector and the anchor's vector."""
    vectors = read_table(spark, data_dir, "movie_vectors")
    return score_against_movie(vectors, anchor).drop("features")


def titled_cosines_to_anchor(
    spark: SparkSession, data_dir: str, anchor: int = LIST_ANCHOR_MOVIE_ID
) -> DataFrame:
    """Compute each stored vector's cosine similarity to the anchor and add movie titles."""
    scores = cosines_to_anchor(spark, data_dir, anchor)
    return attach_titles(scores, read_table(spark, data_dir, "movies"))


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    anchor: int = LIST_ANCHOR_MOVIE_ID,
    k: int = TOP_K,
) -> DataFrame:
    """Find the anchor's ``k`` nearest neighbours by stored vector, including the anchor."""
    vectors = read_table(spark, data_dir, "movie_vectors")
    return find_nearest_by_features(vectors, anchor, k, include_anchor=True).drop(
        "features"
    )


def nearest_by_vector(
    spark: SparkSession,
    data_dir: str,
    anchor: int = LIST_ANCHOR_MOVIE_ID,
    k: int = TOP_K,
) -> DataFrame:
    """Return the anchor's nearest neighbours by stored vector, with titles and no retraining."""
    neighbours = nearest_vectors(spark, data_dir, anchor, k)
    return attach_titles_to_top_k(
        neighbours, read_table(spark, data_dir, "movies")
    ).orderBy("place")


def pair_vector_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vector and co-rater cosine similarities of each pair with enough support."""
    vectors = read_table(spark, data_dir, "movie_vectors")
    return with_vector_cosine(supported_pair_cosines(spark, data_dir), vectors).drop(
        "n_common"
    )


def request_neighbours_by_vector(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return each requested anchor's exact nearest neighbours, including itself, with titles."""
    table_names = ("anchor_requests", "movie_vectors", "movies")
    requests, vectors, movies = read_tables(spark, data_dir, *table_names)
    neighbours = nearest_movies(
        filter_valid_vectors(vectors), k, anchors=requests, include_self=True
    )
    return attach_titles(neighbours.toDF(*ANCHOR_LIST_COLUMNS), movies)


def diversified_neighbours(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Find movies similar to each requested anchor that are not near-duplicates of each other."""
    requests, vectors = read_tables(spark, data_dir, "anchor_requests", "movie_vectors")
    return diverse_movies(filter_valid_vectors(vectors), requests, k).toDF(
        *ANCHOR_LIST_COLUMNS
    )


def approx_vector_neighbours(
    spark: SparkSession, data_dir: str, k: int = TOP_K, recall: float = 0.96
) -> DataFrame:
    """Find approximate nearest neighbours of each valid vector without comparing all pairs."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "movie_vectors"))
    return nearest_movies(vectors, k, recall=recall)


def vector_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group movies with duplicate vectors (up to scale), which dominate each other's top-k lists."""
    return copy_groups(
        filter_valid_vectors(read_table(spark, data_dir, "movie_vectors"))
    )


def cold_start_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a vector from genres for each catalog movie without a valid vector."""
    return predict_vectors_from_genres(
        *read_tables(spark, data_dir, "movies", "movie_vectors")
    )


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from the vector of each movie that has no genre or is held out."""
    return predict_genres_from_vectors(
        *read_tables(spark, data_dir, "movies", "movie_vectors")
    )
