"""Nearest-neighbour queries that rank similar movies by ratings and genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.defaults import LIST_ANCHOR_MOVIE_ID, TOP_K, MIN_COMMON
from reelkin.models.ranker import (
    NeighbourRanker,
    build_pair_labels,
    build_pair_features,
)
from reelkin.operators import neighbours
from reelkin.operators.anchor import find_nearest_by_ratings
from reelkin.operators.catalog import attach_titles, attach_titles_to_top_k
from reelkin.operators.pair_rows import PAIR_KEY
from reelkin.operators.similarity import compute_adjusted_cosines
from reelkin.plans.clusters import assign_genre_clusters
from reelkin.scaling.concurrency import run_concurrently
from reelkin.sources.runs import Run
from reelkin.sources.scratch import checkpoint
from reelkin.sources.tables import read_table, read_tables


def top_titles_by_ratings(
    spark: SparkSession,
    data_dir: str,
    anchor: int = LIST_ANCHOR_MOVIE_ID,
    k: int = TOP_K,
) -> DataFrame:
    """Return the ``k`` titles most similar to the anchor movie by co-rater cosine."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return attach_titles_to_top_k(
        find_nearest_by_ratings(ratings, anchor, k), movies
    ).orderBy("place")


def top_neighbours_by_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = TOP_K,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Write each movie's top-k neighbours by co-rater cosine, with their titles."""
    run = Run(spark, output, "top_neighbours_by_ratings", k=k, min_common=min_common)
    ratings, movies = (run.read_input(data_dir, name) for name in ("ratings", "movies"))

    def build_neighbours() -> DataFrame:
        top_neighbours = neighbours.co_rater_neighbours(ratings, k, min_common)
        return attach_titles(top_neighbours, movies, "neighbour_id", "neighbour_title")

    return run.table("neighbours", build_neighbours)


def top_neighbours_in_cluster(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return each movie's top-k co-rated neighbours within its stored genre cluster."""
    ratings = read_table(spark, data_dir, "ratings")
    return neighbours.find_neighbours_in_clusters(
        ratings, assign_genre_clusters(spark, data_dir), k
    )


def adjusted_cosine_neighbours(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Rank each movie's neighbours by cosine after mean-centring ratings to remove user bias."""
    pairs = compute_adjusted_cosines(read_table(spark, data_dir, "ratings"))
    return neighbours.rank_neighbours(pairs, "score", k)


def blended_neighbours(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Rank neighbours by a blend of co-rater and genre cosine, favouring genre at low support."""
    return neighbours.blend_with_genres(
        *read_tables(spark, data_dir, "ratings", "movies"), k
    )


def genre_neighbours(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Rank genre neighbours for every catalog movie, rated or not, breaking ties by rater count."""
    return neighbours.find_neighbours_by_genre(
        *read_tables(spark, data_dir, "movies", "ratings"), k
    )


def rated_next_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For each movie, return the movies that users most often rate immediately after it."""
    return neighbours.rank_next_rated_movies(read_table(spark, data_dir, "ratings"), k)


def learned_neighbour_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Write neighbours ranked by a blend of similarities trained on what users later liked.

    The run report includes the learned weights and the ROC AUC on held-out users, both for the
    blend and for each individual similarity feature.
    """
    run = Run(spark, output, "learned_neighbour_ranking", k=k)
    table_names = ("ratings", "rating_events", "movies", "movie_vectors")
    ratings, events, movies, vectors = (
        run.read_input(data_dir, name) for name in table_names
    )

    def build_neighbours() -> DataFrame:
        features, labels = run_concurrently(
            spark,
            lambda: checkpoint(build_pair_features(ratings, movies, vectors)),
            lambda: build_pair_labels(ratings, events),
        )
        examples = checkpoint(labels.join(features, PAIR_KEY))
        ranker = NeighbourRanker.fit(examples.filter(~col("is_test")))
        test_auc = ranker.areas_under_curve(examples.filter("is_test"))
        run.report(
            weights=ranker.weights, intercept=ranker.intercept, test_auc=test_auc
        )
        return ranker.neighbours(features, k)

    return run.table("neighbours", build_neighbours)
