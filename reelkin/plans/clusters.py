"""Queries over stored and newly fitted genre clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.defaults import LIST_ANCHOR_MOVIE_ID
from reelkin.models import kmeans
from reelkin.models.genre_centres import GenreCentres
from reelkin.models.kmeans import ClusterSettings
from reelkin.operators import clusters
from reelkin.operators.catalog import (
    encode_genre_features,
    get_movie_genres,
    build_genre_vocabulary,
)
from reelkin.operators.evaluation import links_between_clusters
from reelkin.operators.neighbours import co_rater_neighbours
from reelkin.sources.runs import Run
from reelkin.sources.scratch import checkpoint
from reelkin.sources.tables import read_table

# Refitted centres are means rather than short decimals, so distances are rounded to fewer
# decimal places when detecting ties.
REFIT_DECIMALS = 9


def load_stored_centres(spark: SparkSession, data_dir: str) -> GenreCentres:
    """Load the cluster centres from the data directory."""
    return GenreCentres.from_table(read_table(spark, data_dir, "genre_centroids"))


def _assign_to_stored_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = get_movie_genres(read_table(spark, data_dir, "movies"))
    return load_stored_centres(spark, data_dir).assign(movies)


def assign_genre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalog movie to its nearest stored centre."""
    return _assign_to_stored_centres(spark, data_dir).drop("genres")


def stored_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of squared distances (WSSSE) from catalog movies to their stored centres."""
    return clusters.cluster_cost(_assign_to_stored_centres(spark, data_dir))


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, cost and silhouette score of each stored cluster, and the total cost."""
    centres = load_stored_centres(spark, data_dir)
    assignments = centres.assign(
        get_movie_genres(read_table(spark, data_dir, "movies"))
    )
    return clusters.quality_per_cluster(assignments, centres.cluster_ids)


def same_cluster_ratings(
    spark: SparkSession, data_dir: str, anchor: int = LIST_ANCHOR_MOVIE_ID
) -> DataFrame:
    """Return the ratings of all movies in the anchor movie's stored cluster."""
    ratings = read_table(spark, data_dir, "ratings")
    return clusters.ratings_in_cluster_of(
        ratings, _assign_to_stored_centres(spark, data_dir), anchor
    )


def cluster_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored cluster by the genres and ratings of its movies."""
    ratings = read_table(spark, data_dir, "ratings")
    return clusters.genre_profiles(_assign_to_stored_centres(spark, data_dir), ratings)


def cluster_filter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cross-cluster nearest neighbours that prefiltering by cluster would drop."""
    neighbours = co_rater_neighbours(read_table(spark, data_dir, "ratings"))
    return links_between_clusters(
        neighbours, _assign_to_stored_centres(spark, data_dir)
    )


def refine_genre_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the stored centres to the current catalog, preserving their ids, and write them."""
    run = Run(spark, output, "refine_genre_centroids")
    movies = checkpoint(get_movie_genres(run.read_input(data_dir, "movies")))
    initial_centres = GenreCentres.from_table(
        run.read_input(data_dir, "genre_centroids"), REFIT_DECIMALS
    )
    refitted_centres = run.table(
        "genre_centroids", lambda: initial_centres.refitted(movies).to_table(spark)
    )
    initial_assignments = initial_centres.assign(movies).withColumnRenamed(
        "cluster_id", "start_cluster_id"
    )
    final_assignments = GenreCentres.from_table(
        refitted_centres, REFIT_DECIMALS
    ).assign(initial_assignments.drop("sq_dist"))
    assignments = run.table("assignments", lambda: final_assignments.drop("genres"))
    run.report(wssse=clusters.cluster_cost(assignments).first().wssse)
    return assignments


def fit_genre_centres(
    spark: SparkSession, data_dir: str, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Fit new k-means centres to the catalog's multi-hot genre features, in vocabulary order."""
    movies = read_table(spark, data_dir, "movies")
    points = kmeans.weighted_points(
        encode_genre_features(movies, build_genre_vocabulary(movies))
    )
    return kmeans.centres_table(spark, kmeans.fit_centres(points, settings))


def choose_cluster_count(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = (1, 2, 4, 8, 16)
) -> DataFrame:
    """Compute the clustering cost for each cluster count, with genres sorted by code point."""
    movies = read_table(spark, data_dir, "movies")
    points = kmeans.weighted_points(
        encode_genre_features(movies, sorted(build_genre_vocabulary(movies)))
    )
    return kmeans.compare_cluster_counts(points, counts)
