"""Queries that incrementally update stored tables from change feeds.

A store is initialized once from its base table, ``ratings`` or ``movies``. Later changes must be
appended to its change feed. An output folder is rejected if its base table has changed: load the
new base table into a new folder.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.defaults import PAIR_ANCHOR_MOVIE_ID
from reelkin.operators.changes import apply_rating_events
from reelkin.operators.evaluation import list_churn
from reelkin.operators.neighbours import co_rater_neighbours
from reelkin.operators.ranking import collect_ranked_arrays
from reelkin.operators.ratings import CELL_KEY
from reelkin.operators.similarity import build_rating_versions
from reelkin.scaling.concurrency import run_concurrently
from reelkin.scaling.sizing import materialize_lookup
from reelkin.sources.folders import fingerprint
from reelkin.sources.runs import Run
from reelkin.sources.scratch import (
    checkpoint,
    checkpoint_and_clean_shuffles,
    create_scratch_folder,
)
from reelkin.sources.tables import read_table, read_tables, table_path
from reelkin.sources.versioned import VersionedTable
from reelkin.stores.anchor_history import AnchorHistory
from reelkin.stores.latest import Catalog, CurrentRatings, GenreFeatures
from reelkin.stores.pair_table import PairTable

NEIGHBOUR_LIST_SCHEMA = (
    "movie_id bigint, neighbour_ids array<bigint>, cosines array<double>"
)


def merge_rating_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge rating inserts, updates and deletes into the current ratings table."""
    return _open_ratings_store(spark, data_dir, output).read()


def merge_catalog_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the catalog, keeping one row per movie."""
    return _open_catalog_store(spark, data_dir, output).read()


def update_pair_similarities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply added and retracted ratings to the stored pair table and return the changed pairs."""
    run = Run(spark, output, "update_pair_similarities")
    pair_table = PairTable(run.read_input(data_dir, "ratings"), run.folder)
    pair_table.load()
    return pair_table.apply(read_table(spark, data_dir, "rating_events"))


def extend_genre_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode changed movies with the stored genre vocabulary, appending indices for new genres."""
    run = Run(spark, output, "extend_genre_features")
    feature_store = GenreFeatures(spark, run.folder)
    feature_store.load(run.read_input(data_dir, "movies"))
    feature_store.apply(read_table(spark, data_dir, "catalog_changes"))
    return feature_store.read().filter(col("change_id").isNotNull()).drop("change_id")


def backfill_anchor_similarity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    anchor: int = PAIR_ANCHOR_MOVIE_ID,
    months: Sequence[date] = (),
) -> DataFrame:
    """Backfill snapshots of each movie's similarity to the anchor for ``months`` (default: all)."""
    history = AnchorHistory(
        spark, output or create_scratch_folder(spark, "history"), anchor
    )
    history.backfill(read_table(spark, data_dir, "ratings"), months)
    return history.read()


def refresh_neighbour_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply both change feeds, then recompute and atomically publish active movies' neighbours.

    Use the same output folder for every scheduled run and restart. Each stage is labelled with
    the version of its inputs and is skipped if they have not changed.
    """
    output = output or create_scratch_folder(spark, "refresh")
    ratings, catalog = run_concurrently(
        spark,
        lambda: _open_ratings_store(spark, data_dir, f"{output}/ratings"),
        lambda: _open_catalog_store(spark, data_dir, f"{output}/catalog"),
    )
    output_table = VersionedTable(
        spark, f"{output}/neighbours", NEIGHBOUR_LIST_SCHEMA, ["movie_id"]
    )
    label = f"ratings-{ratings.table.version_number()}-catalog-{catalog.table.version_number()}"
    if not output_table.has(label):
        active_movies = catalog.read().select("movie_id")
        current_ratings = ratings.read().select(*CELL_KEY, "rating")
        active_movie_ratings = checkpoint_and_clean_shuffles(
            current_ratings.join(
                materialize_lookup(active_movies), "movie_id", "left_semi"
            )
        )
        array_cols = {"neighbour_ids": "neighbour_id", "cosines": "cosine"}
        neighbour_lists = collect_ranked_arrays(
            co_rater_neighbours(active_movie_ratings),
            active_movies,
            "movie_id",
            **array_cols,
        )
        output_table.publish(neighbour_lists, label)
    return output_table.read()


def neighbour_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much rating events would change each neighbour list, as a pre-publish check."""
    ratings, events = read_tables(spark, data_dir, "ratings", "rating_events")
    updated_ratings = apply_rating_events(ratings, checkpoint(events.distinct()))
    ratings_before, ratings_after = build_rating_versions(ratings, updated_ratings)
    return list_churn(
        co_rater_neighbours(ratings_before), co_rater_neighbours(ratings_after)
    )


def _open_ratings_store(
    spark: SparkSession, data_dir: str, folder: str | None
) -> CurrentRatings:
    run = Run(spark, folder, "merge_rating_events")
    store = CurrentRatings(spark, run.folder)
    store.load(run.read_input(data_dir, "ratings"))
    store.apply(*_read_feed(spark, data_dir, "rating_events"))
    return store


def _open_catalog_store(
    spark: SparkSession, data_dir: str, folder: str | None
) -> Catalog:
    run = Run(spark, folder, "merge_catalog_changes")
    store = Catalog(spark, run.folder)
    store.load(run.read_input(data_dir, "movies"))
    store.apply(*_read_feed(spark, data_dir, "catalog_changes"))
    return store


def _read_feed(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    """Return a change feed and a label derived from the fingerprint of its files.

    The fingerprint is computed before the read so that it never includes an unread file.
    """
    label = f"feed-{fingerprint(spark, table_path(data_dir, name))}"
    return read_table(spark, data_dir, name), label
