"""Last-write-wins tables for current ratings, the movie catalog and genre features.

Deletes are stored as tombstones that are filtered out on read. This prevents a late-arriving
change from restoring a record that a newer change deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from reelkin.functions.genres import multi_hot
from reelkin.functions.vectors import zero_pad
from reelkin.operators.catalog import (
    assign_genre_indices,
    deduplicate_movies,
    aggregate_genre_occurrences,
    encode_genre_features,
)
from reelkin.operators.changes import (
    CATALOG_ORDER,
    RATING_ORDER,
    get_latest_per_key,
    get_latest_catalog_changes,
    get_latest_rating_events,
)
from reelkin.operators.ratings import CELL_KEY, filter_finite_ratings
from reelkin.scaling.sizing import collect_model
from reelkin.sources.scratch import checkpoint
from reelkin.sources.versioned import VersionedTable

CURRENT_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, event_id bigint"
_CHANGE_SCHEMA = "is_removal boolean, changed_at timestamp, change_id bigint"


def upsert_if_newer(
    table: VersionedTable,
    updates_df: DataFrame,
    order_cols: Sequence[str],
    label: str | None = None,
    preserved_cols: Sequence[str] = (),
) -> None:
    """Upsert rows that have a new key or are newer than the existing row by ``order_cols``.

    ``updates_df`` must have one row per key. Nothing is written if no row qualifies, and a
    recently committed ``label`` skips the comparison entirely. Columns in ``preserved_cols`` keep
    their existing values.
    """
    if table.has(label):
        return
    updates_df = checkpoint(updates_df)
    existing_df = table.read_matching(updates_df.select(*table.key))
    existing_df = existing_df.select(
        *table.key, struct(*order_cols).alias("_stored"), *preserved_cols
    )
    is_newer = col("_stored").isNull() | (struct(*order_cols) > col("_stored"))
    newer_df = checkpoint(
        updates_df.join(existing_df, table.key, "left").filter(is_newer)
    )
    if not newer_df.isEmpty():
        table.merge(newer_df, label=label)


def _with_default_change_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        lit(False).alias("is_removal"),
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
    )


class CurrentRatings:
    """The latest rating for each user and movie, by ``rated_at``.

    On a tie, events take precedence over rows from the initial load. Remaining ties go to the
    highest event ID for events and the highest rating for initially loaded rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, CURRENT_RATINGS_SCHEMA, CELL_KEY)

    def load(self, ratings_df: DataFrame) -> None:
        """Load the initial ratings unless the table is already initialized."""
        if not self.table.version_number():
            null_event_id = lit(None).cast("bigint").alias("event_id")
            valid_df = filter_finite_ratings(ratings_df).select(
                *CELL_KEY, "rating", "rated_at", null_event_id
            )
            self.table.publish(get_latest_per_key(valid_df, CELL_KEY, RATING_ORDER))

    def apply(self, events_df: DataFrame, label: str | None = None) -> None:
        """Upsert and delete ratings. Batches may be replayed or arrive out of order."""
        upsert_if_newer(
            self.table, get_latest_rating_events(events_df), RATING_ORDER, label
        )

    def read(self) -> DataFrame:
        """Return the active ratings. ``event_id`` is null for rows from the initial load."""
        return filter_finite_ratings(self.table.read())


class Catalog:
    """The current title and sorted set of genres for each movie."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = (
            "movie_id bigint, title string, genres array<string>, was_loaded boolean"
        )
        self.table = VersionedTable(
            spark, folder, f"{schema}, {_CHANGE_SCHEMA}", ["movie_id"]
        )

    def load(self, movies_df: DataFrame) -> None:
        """Load the initial catalog unless the table is already initialized."""
        if not self.table.version_number():
            deduplicated_df = deduplicate_movies(movies_df).withColumn(
                "was_loaded", lit(True)
            )
            self.table.publish(_with_default_change_metadata(deduplicated_df))

    def apply(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Upsert and delete movies. Batches may be replayed or arrive out of order."""
        upsert_if_newer(
            self.table,
            get_latest_catalog_changes(changes_df),
            CATALOG_ORDER,
            label,
            ["was_loaded"],
        )

    def read(self) -> DataFrame:
        """Return active movies, marked 'kept', 'replaced' or 'inserted' since the initial load."""
        outcome = (
            when(col("change_id").isNull(), "kept")
            .when(col("was_loaded"), "replaced")
            .otherwise("inserted")
        )
        active_df = self.table.read().filter(~col("is_removal"))
        return active_df.select("movie_id", "title", "genres", outcome.alias("outcome"))


class GenreFeatures:
    """Multi-hot genre vectors for each movie, over an append-only vocabulary.

    Genre indices never change, so stored vectors remain valid and only need zero-padding on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"movie_id bigint, features array<double>, {_CHANGE_SCHEMA}"
        self.table = VersionedTable(spark, f"{folder}/features", schema, ["movie_id"])
        self.slots = VersionedTable(
            spark, f"{folder}/slots", "genre string, slot int", ["genre"]
        )

    def vocabulary(self) -> list[str]:
        """Return the stored genres in index order."""
        return [
            row.genre
            for row in collect_model(self.slots.read().orderBy("slot"), "genres")
        ]

    def load(self, movies_df: DataFrame) -> None:
        """Encode and store the initial catalog unless the table is already initialized."""
        if not self.table.version_number():
            self.slots.publish(
                assign_genre_indices(aggregate_genre_occurrences(movies_df))
            )
            self.table.publish(
                _with_default_change_metadata(
                    encode_genre_features(movies_df, self.vocabulary())
                )
            )

    def apply(self, changes_df: DataFrame) -> None:
        """Append new genres to the vocabulary, then encode changed movies and apply deletes."""
        genres_df = aggregate_genre_occurrences(
            changes_df.filter(~col("is_removal")), order="change_id"
        )
        new_genres_df = checkpoint(
            genres_df.join(self.slots.read(), "genre", "left_anti")
        )
        if not new_genres_df.isEmpty():
            self.slots.merge(
                assign_genre_indices(new_genres_df, first_slot=len(self.vocabulary()))
            )
        features = multi_hot("genres", self.vocabulary())
        encoded_df = get_latest_catalog_changes(changes_df).withColumn(
            "features", features
        )
        upsert_if_newer(self.table, encoded_df, CATALOG_ORDER)

    def read(self) -> DataFrame:
        """Return each active movie's zero-padded ``features`` and latest ``change_id``, if any."""
        features = zero_pad("features", len(self.vocabulary())).alias("features")
        active_df = self.table.read().filter(~col("is_removal"))
        return active_df.select("movie_id", features, "change_id")
