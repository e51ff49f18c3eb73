"""Titles, genre sets and the genre vocabulary of a catalog.

A catalog has ``movie_id``, ``title`` and pipe-separated ``genres``, and may contain duplicate ids.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from reelkin.defaults import RANK, SEPARATOR
from reelkin.functions.fields import quote_field
from reelkin.functions.genres import multi_hot, split_genres
from reelkin.functions.vectors import vector_status
from reelkin.scaling.ordering import with_row_numbers
from reelkin.scaling.sizing import materialize_lookup, broadcast_if_small, collect_model
from reelkin.sources.scratch import checkpoint

GENRE_INDEX_ORDER = ["first_seen", "genre"]


def get_movie_titles(movies: DataFrame) -> DataFrame:
    """Return the minimum non-null title per movie, so that joins on the result never fan out."""
    return movies.groupBy("movie_id").agg(F.min("title").alias("title"))


def nullify_empty_titles(movies: DataFrame) -> DataFrame:
    """Replace empty titles with null, since a text file cannot distinguish the two."""
    return movies.withColumn("title", nullif("title", lit("")))


def attach_titles(
    df: DataFrame,
    movies: DataFrame,
    join_key: str = "movie_id",
    title_col: str = "title",
) -> DataFrame:
    """Add a movie title column directly after ``join_key``; unknown movies get null."""
    return _join_titles(
        df, materialize_lookup(get_movie_titles(movies).toDF(join_key, title_col))
    )


def attach_titles_to_top_k(top_k: DataFrame, movies: DataFrame) -> DataFrame:
    """Like :func:`attach_titles` for a small result, but filter the catalog to its movies first."""
    top_k = checkpoint(top_k)
    top_movies = movies.join(
        broadcast_if_small(top_k.select("movie_id")), "movie_id", "left_semi"
    )
    return _join_titles(top_k, get_movie_titles(top_movies))


def _join_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    columns, (join_key, title_col) = list(df.columns), titles.columns
    columns.insert(columns.index(join_key) + 1, title_col)
    return df.join(titles, join_key, "left").select(*columns)


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Return one row per movie, with its minimum title and the sorted union of its ``genres``."""
    return (
        movies.select(
            "movie_id", "title", explode_outer(split_genres("genres")).alias("genre")
        )
        .groupBy("movie_id")
        .agg(
            F.min("title").alias("title"),
            sort_array(collect_set("genre")).alias("genres"),
        )
    )


def get_movie_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie, with the sorted set of its ``genres``."""
    return deduplicate_movies(movies).drop("title")


def merge_catalog_lines(lines: DataFrame) -> DataFrame:
    """Merge parsed catalog lines into one row per movie, with genres in first-seen order."""
    tokens = nullify_empty_titles(lines).select(
        "movie_id",
        "line_id",
        "title",
        posexplode_outer(split_genres("genres")).alias("position", "genre"),
    )
    first_occurrence = when(col("genre").isNotNull(), struct(*GENRE_INDEX_ORDER))
    return (
        tokens.groupBy("movie_id", "genre")
        .agg(
            F.min("title").alias("title"),
            F.min(struct("line_id", "position")).alias("first_seen"),
            count_if(coalesce("position", lit(0)) == 0).alias("n_lines"),
        )
        .groupBy("movie_id")
        .agg(
            F.min("title").alias("title"),
            sort_array(collect_list(first_occurrence))["genre"].alias("genres"),
            F.sum("n_lines").alias("n_lines"),
        )
    )


def aggregate_genre_occurrences(
    movies: DataFrame, order: str = "movie_id"
) -> DataFrame:
    """Return ``n_movies`` and ``first_seen``, the minimum (order, position), for each ``genre``."""
    return (
        movies.select(
            "*", posexplode(split_genres("genres")).alias("position", "genre")
        )
        .groupBy("genre")
        .agg(
            F.min(struct(col(order).alias("row"), "position")).alias("first_seen"),
            count_distinct("movie_id").alias("n_movies"),
        )
    )


def assign_genre_indices(occurrences: DataFrame, first_slot: int = 0) -> DataFrame:
    """Assign consecutive feature indices in first-seen order, breaking ties by code point."""
    index = (col("number") + (first_slot - 1)).cast("int").alias("slot")
    return with_row_numbers(occurrences, GENRE_INDEX_ORDER, "number").select(
        "genre", index, "n_movies"
    )


def build_genre_vocabulary(
    movies: DataFrame, order: str = "movie_id", min_movies: int = 1
) -> list[str]:
    """Collect the genres in feature index order, one per dimension of the feature vector."""
    genres = aggregate_genre_occurrences(movies, order)
    if min_movies > 1:
        genres = genres.filter(col("n_movies") >= min_movies)
    sorted_genres = genres.orderBy(*GENRE_INDEX_ORDER).select("genre")
    return [row.genre for row in collect_model(sorted_genres, "genres")]


def encode_genre_features(movies: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Encode each movie's genres as multi-hot ``features`` over the vocabulary."""
    features = multi_hot("genres", vocabulary).alias("features")
    return get_movie_genres(movies).select("movie_id", features)


def format_feature_lines(
    lines: DataFrame, vocabulary: Sequence[str], separator: str = SEPARATOR
) -> DataFrame:
    """Format each parsed catalog line as an ``out_line`` of id, quoted title and genre flags."""
    flags = multi_hot("genres", vocabulary).cast("array<int>").cast("array<string>")
    out_line = concat_ws(separator, "movie_id", quote_field(col("title")), flags)
    tokenized = lines.withColumn("genres", split_genres("genres"))
    return tokenized.select("line_id", "movie_id", out_line.alias("out_line"))


def filter_valid_vectors(vectors: DataFrame, dimension: int = RANK) -> DataFrame:
    """Keep the non-zero vectors that have exactly ``dimension`` values, all finite."""
    return vectors.filter(vector_status("features", dimension) == "ok")
