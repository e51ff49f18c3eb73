"""Batch computation of the nearest neighbours of every movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from reelkin.defaults import TOP_K, MIN_COMMON, SHRINKAGE
from reelkin.functions.genres import (
    MASK_BITS,
    genre_cosine,
    genre_mask,
    mask_cosine,
    multi_hot,
)
from reelkin.functions.vectors import dot, unit_vector
from reelkin.operators.catalog import (
    aggregate_genre_occurrences,
    get_movie_genres,
    build_genre_vocabulary,
)
from reelkin.operators.pair_rows import (
    LINK_KEY,
    PAIR_KEY,
    MovieBundles,
    attach_to_both,
    attach_vectors,
    to_bidirectional_links,
)
from reelkin.operators.ranking import ranking_order, top_k_per_group
from reelkin.operators.ratings import CELL_KEY, get_distinct_interactions
from reelkin.operators.similarity import (
    Ratings,
    compute_pair_similarities,
    compute_bidirectional_similarities,
)
from reelkin.scaling.ordering import with_row_numbers, with_lead
from reelkin.scaling.sizing import materialize_lookup
from reelkin.search.index import VectorIndex
from reelkin.sources.scratch import checkpoint


def rank_neighbours(pairs: DataFrame, score_col: str, k: int = TOP_K) -> DataFrame:
    """Return each movie's top ``k`` neighbours from a pair table, breaking ties by lowest id."""
    return top_k_per_group(
        to_bidirectional_links(pairs),
        "movie_id",
        ranking_order(score_col, "neighbour_id"),
        k,
    )


def find_neighbours_from_pairs(similarities: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each movie's top ``k`` neighbours among those with a positive ``cosine``."""
    return rank_neighbours(similarities.filter(col("cosine") > 0), "cosine", k)


def co_rater_neighbours(
    ratings: Ratings, k: int = TOP_K, min_common: int = MIN_COMMON
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by co-rater cosine, subject to a minimum support."""
    return find_neighbours_from_pairs(compute_pair_similarities(ratings, min_common), k)


def find_neighbours_in_clusters(
    ratings: DataFrame,
    clusters: DataFrame,
    k: int = TOP_K,
    min_common: int = MIN_COMMON,
) -> DataFrame:
    """Find co-rater neighbours within each cluster, without generating cross-cluster pairs."""
    labelled = ratings.join(
        materialize_lookup(clusters.select("movie_id", "cluster_id")), "movie_id"
    )
    return find_neighbours_from_pairs(
        compute_pair_similarities(labelled, min_common, ["cluster_id"]), k
    )


class _GenreSets:
    """Genre sets per movie, encoded as bitmasks if possible and bundled for broadcast if small."""

    def __init__(self, movies: DataFrame) -> None:
        movie_genres = get_movie_genres(movies)
        self._cosine = genre_cosine
        vocabulary = [
            row.genre for row in aggregate_genre_occurrences(movies).take(MASK_BITS + 1)
        ]
        if len(vocabulary) <= MASK_BITS:
            movie_genres = movie_genres.withColumn(
                "genres", genre_mask("genres", vocabulary)
            )
            self._cosine = mask_cosine
        self._sets = checkpoint(movie_genres)
        self.bundles = MovieBundles.if_small(self._sets, "genres")

    def with_cosine(self, pairs: DataFrame) -> DataFrame:
        if self.bundles is None:
            with_genres = attach_to_both(pairs, self._sets, "left")
        else:
            with_genres = self.bundles.attach_to_both(pairs)
        similarity = self._cosine(col("genres_a"), col("genres_b")).alias(
            "genre_cosine"
        )
        return with_genres.select(*pairs.columns, similarity)


def with_genre_cosine(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the cosine of each pair's two genre sets; 0 if either is empty or not in the catalog."""
    return _GenreSets(movies).with_cosine(pairs)


def with_vector_cosine(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the cosine of each pair's two ``features``; null if either is missing or invalid."""
    unit_vectors = vectors.select("movie_id", unit_vector("features").alias("unit"))
    cosine = dot("unit_a", "unit_b").alias("vector_cosine")
    return attach_vectors(pairs, unit_vectors).select(*pairs.columns, cosine)


def blend_with_genres(
    ratings: DataFrame, movies: DataFrame, k: int = TOP_K, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Rank neighbours by their co-rater cosine, shrunk towards their genre cosine.

    A pair row is much larger than a packed co-rating. So when the genres can be broadcast, each
    pair is aggregated in both directions and each task shuffles only its top neighbours.
    """
    support = col("n_common")
    score = (support * col("cosine") + shrinkage * col("genre_cosine")) / (
        support + shrinkage
    )
    genre_sets = _GenreSets(movies)
    if genre_sets.bundles is None:
        pairs = genre_sets.with_cosine(compute_pair_similarities(ratings))
        return rank_neighbours(pairs.withColumn("score", score), "score", k)
    pairs = genre_sets.with_cosine(
        compute_bidirectional_similarities(ratings)
    ).withColumn("score", score)
    links = pairs.withColumnsRenamed(dict(zip(PAIR_KEY, LINK_KEY, strict=True)))
    return top_k_per_group(links, "movie_id", ranking_order("score", "neighbour_id"), k)


def find_neighbours_by_genre(
    movies: DataFrame, ratings: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each movie's top ``k`` neighbours by genre cosine, then ``n_raters``, then id.

    Movies with the same genres have the same ranking, so each distinct genre set is searched once,
    for ``k`` + 1 movies in case the movie itself is among them. For the same reason only the
    ``k`` + 1 most rated movies of a set can appear in any list.
    """
    rater_counts = (
        get_distinct_interactions(ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("n_raters"))
    )
    movie_genres = checkpoint(get_movie_genres(movies).filter(size("genres") > 0))
    popularity_order = [desc("n_raters"), "movie_id"]
    with_counts = movie_genres.join(rater_counts, "movie_id", "left").fillna(
        0, ["n_raters"]
    )
    candidates = top_k_per_group(with_counts, "genres", popularity_order, k + 1)
    # The search breaks ties by id, so assign candidate ids in order of popularity.
    candidates = with_row_numbers(candidates, popularity_order, "match_id")
    representatives = candidates.filter(col("place") == 1)
    queries = representatives.select(col("match_id").alias("query_id"), "genres")

    # A genre that occurs in only one movie is never shared, so it contributes only to the norm.
    flags = multi_hot("genres", build_genre_vocabulary(movies, min_movies=2) or [""])
    genre_vector = transform(flags, lambda flag: flag / sqrt(size("genres"))).alias(
        "vector"
    )
    index = VectorIndex.for_exact_search(candidates.select("match_id", genre_vector))
    matches = index.search(queries.select("query_id", genre_vector), k + 1)
    neighbours = candidates.select(
        "match_id", col("movie_id").alias("neighbour_id"), "n_raters"
    )
    entry = struct("place", "neighbour_id", col("score").alias("cosine"), "n_raters")
    neighbour_lists = (
        matches.filter(col("score") > 0)
        .join(neighbours, "match_id")
        .join(queries, "query_id")
        .groupBy("genres")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    without_self = F.filter("entries", lambda x: x["neighbour_id"] != col("movie_id"))
    return (
        movie_genres.join(materialize_lookup(neighbour_lists), "genres")
        .select(
            "movie_id",
            posexplode(F.slice(without_self, 1, k)).alias("position", "entry"),
        )
        .select("movie_id", "entry.*", "position")
        .withColumn("place", col("position") + 1)
        .drop("position")
    )


def rank_next_rated_movies(ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` movies most often rated right after each movie, using first ratings only."""
    first_ratings = (
        ratings.filter(col("rated_at").isNotNull())
        .groupBy(*CELL_KEY)
        .agg(F.min("rated_at").alias("rated_at"))
    )
    transitions = checkpoint(
        with_lead(
            first_ratings, "user_id", ["rated_at", "movie_id"], "movie_id", "next_id"
        )
        .filter(col("next_id").isNotNull())
        .groupBy("movie_id", "next_id")
        .agg(count("*").alias("n_users"))
    )
    outgoing_totals = transitions.groupBy("movie_id").agg(
        F.sum("n_users").alias("n_steps")
    )
    return (
        top_k_per_group(transitions, "movie_id", [desc("n_users"), "next_id"], k)
        .join(outgoing_totals, "movie_id")
        .withColumn("share", col("n_users") / col("n_steps"))
        .drop("n_steps")
    )
