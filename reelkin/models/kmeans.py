"""Euclidean k-means on a ``features`` column.

Identical vectors are first deduplicated into weighted points. Genre flags repeat so often that
each iteration then reads only a small fraction of the catalog.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    desc,
    posexplode,
    struct,
    transform,
)

from reelkin.defaults import CLUSTER_ITERATIONS, N_CLUSTERS, SEED
from reelkin.functions.scalars import nested_literal, round_half_up
from reelkin.functions.vectors import squared_distance
from reelkin.scaling.concurrency import run_concurrently
from reelkin.scaling.sizing import collect_scalar
from reelkin.sources.scratch import checkpoint
from reelkin.sources.tables import create_small_table

Centres = list[list[float]]

# Distances are compared to this many decimal places; ties go to the lowest cluster id.
DISTANCE_DECIMALS = 12

_POINTS_PER_TASK = 20_000

FIT_SCHEMA = "k int, wssse double, centres array<array<double>>, sizes array<bigint>"


@dataclass(frozen=True)
class ClusterSettings:
    """K-means hyperparameters.

    Attributes:
        n_clusters: The number of clusters.
        cluster_iterations: The maximum number of iterations.
        cluster_seed: The random seed for reproducible initialisation.
    """

    n_clusters: int = N_CLUSTERS
    cluster_iterations: int = CLUSTER_ITERATIONS
    cluster_seed: int = SEED


def centres_table(spark: SparkSession, centres: Centres) -> DataFrame:
    """Return one row per ``centre``, with its index as ``cluster_id``."""
    rows = [
        {"cluster_id": index, "centre": centre} for index, centre in enumerate(centres)
    ]
    return create_small_table(spark, rows, "cluster_id int, centre array<double>")


def weighted_points(df: DataFrame) -> DataFrame:
    """Deduplicate ``features`` with counts as ``weight``, then partition and sort by value.

    MLlib's initialisation depends on the data layout, so a seed alone does not make it reproducible.
    """
    points = checkpoint(df.groupBy("features").agg(count("*").alias("weight")))
    n_partitions = max(1, math.ceil(points.count() / _POINTS_PER_TASK))
    return checkpoint(
        points.repartition(n_partitions, "features").sortWithinPartitions("features")
    )


def assign_clusters(
    df: DataFrame, centres: Centres, decimals: int = DISTANCE_DECIMALS
) -> DataFrame:
    """Add the nearest centre's index as ``cluster_id`` and its squared distance as ``sq_dist``."""
    distances = transform(
        nested_literal(centres, "array<array<double>>"),
        lambda centre: squared_distance("features", centre),
    )
    candidates = transform(
        distances,
        lambda sq_dist, index: struct(
            round_half_up(sq_dist, decimals),
            index.alias("cluster_id"),
            sq_dist.alias("sq_dist"),
        ),
    )
    labelled = df.withColumn("_nearest", array_min(candidates))
    return labelled.select(*df.columns, "_nearest.cluster_id", "_nearest.sq_dist")


def fit_centres(
    points: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> Centres:
    """Fit k sorted centres to :func:`weighted_points`, or fewer only if there are fewer points."""
    k, iterations, seed = astuple(settings)
    centres = [row.features for row in points.take(k + 1)]
    if len(centres) <= k:
        return sorted(centres)
    if k == 1:
        return refine_centres(points, centres[:1], 1)
    # The default solver can fail on vectors that are nearly all zeros.
    kmeans = KMeans(
        k=k, maxIter=iterations, seed=seed, tol=0.0, weightCol="weight", solver="row"
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector("features")))
    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    for _ in range(k):
        non_empty_clusters = collect_scalar(
            assign_clusters(points, centres), collect_set("cluster_id")
        )
        if len(non_empty_clusters) == k:
            break
        initial_centres = _pad_with_farthest_points(
            points,
            [centres[cluster_id] for cluster_id in sorted(non_empty_clusters)],
            k,
        )
        centres = refine_centres(points, initial_centres, iterations)
    return sorted(centres)


def _pad_with_farthest_points(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Replace empty clusters by adding the farthest points as centres until there are ``k``."""
    while len(centres) < k:
        farthest = (
            assign_clusters(points, centres)
            .orderBy(desc("sq_dist"), "features")
            .first()
        )
        centres = [*centres, farthest.features]
    return centres


def refine_centres(
    points: DataFrame,
    centres: Centres,
    iterations: int = CLUSTER_ITERATIONS,
    decimals: int = DISTANCE_DECIMALS,
) -> Centres:
    """Run Lloyd's algorithm to convergence or ``iterations``; empty clusters keep their centres."""
    weighted_mean = F.sum(col("value") * col("weight")) / F.sum("weight")
    for _ in range(iterations):
        coordinates = (
            assign_clusters(points, centres, decimals)
            .select(
                "cluster_id", "weight", posexplode("features").alias("axis", "value")
            )
            .groupBy("cluster_id", "axis")
            .agg(weighted_mean)
        )
        updated_centres = [list(centre) for centre in centres]
        for cluster_id, axis, value in coordinates.collect():
            updated_centres[cluster_id][axis] = value
        if updated_centres == centres:
            break
        centres = updated_centres
    return centres


def compare_cluster_counts(points: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Fit k-means for each ``k`` and return its WSSSE, centres and cluster sizes."""

    def fit_and_evaluate(k: int) -> dict:
        centres = fit_centres(points, ClusterSettings(k))
        cost = F.sum(col("weight") * col("sq_dist"))
        cluster_stats = (
            assign_clusters(points, centres)
            .groupBy("cluster_id")
            .agg(F.sum("weight"), cost)
        )
        sizes, wssse = [0] * len(centres), 0.0
        for cluster_id, size, cluster_cost in sorted(cluster_stats.collect()):
            sizes[cluster_id] = size
            wssse += cluster_cost
        return {"k": k, "wssse": wssse, "centres": centres, "sizes": sizes}

    spark = points.sparkSession
    results = run_concurrently(spark, *(partial(fit_and_evaluate, k) for k in k_values))
    return create_small_table(spark, results, FIT_SCHEMA)
