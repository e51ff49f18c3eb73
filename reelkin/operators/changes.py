"""Resolve change feeds regardless of the order in which events arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from reelkin.functions.genres import genre_set
from reelkin.functions.scalars import is_finite
from reelkin.operators.ratings import CELL_KEY, filter_finite_ratings
from reelkin.scaling.sizing import materialize_lookup

# Sort columns that determine the latest row for a key. Nulls sort before all other values.
RATING_ORDER = ["rated_at", "event_id", "rating"]
CATALOG_ORDER = ["changed_at", "change_id"]


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``.

    Uses an aggregation so that hot keys are reduced map-side before the shuffle.
    """
    latest = F.max(struct(*order, *df.drop(*key_cols, *order).columns)).alias("latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def filter_rating_upserts(events: DataFrame) -> DataFrame:
    """Keep the events that set a finite rating, excluding removals."""
    return filter_finite_ratings(events.filter(~col("is_removal")))


def get_latest_rating_events(events: DataFrame) -> DataFrame:
    """Return the latest valid event per user and movie; ``rating`` is null for removals."""
    rating = when(~col("is_removal"), col("rating")).alias("rating")
    valid = events.filter(col("is_removal") | is_finite("rating"))
    return get_latest_per_key(
        valid.select(*CELL_KEY, "rated_at", "event_id", rating), CELL_KEY, RATING_ORDER
    )


def apply_rating_events(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Append the ratings from already deduplicated events and drop rows superseded by a removal."""
    columns = [*CELL_KEY, "rating", "rated_at"]
    combined = (
        filter_finite_ratings(ratings)
        .select(*columns)
        .union(filter_rating_upserts(events).select(*columns))
    )
    removals = (
        events.filter("is_removal")
        .groupBy(*CELL_KEY)
        .agg(F.max("rated_at").alias("removed_at"))
    )
    is_active = col("removed_at").isNull() | (col("rated_at") > col("removed_at"))
    return (
        combined.join(materialize_lookup(removals), CELL_KEY, "left")
        .filter(is_active)
        .select(*columns)
    )


def get_latest_catalog_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per movie, with its ``genres`` as a sorted set."""
    latest = get_latest_per_key(changes, ["movie_id"], CATALOG_ORDER)
    return latest.withColumn("genres", genre_set("genres"))
