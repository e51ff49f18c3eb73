"""Common table expressions (CTEs) and SQL fragments shared by the ``*_sql`` modules."""

# finite: rating rows with a finite rating value.
FINITE_RATINGS_CTE = "finite AS (SELECT * FROM ratings WHERE isfinite(rating))"

# Aggregate expression for the cosine similarity of two rating tables aliased as a and b.
RATING_COSINE_EXPR = (
    "sum(a.rating * b.rating) "
    "/ nullif(sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)), 0)"
)


def build_pairs_cte(ratings_table: str, cte_name: str = "pairs") -> str:
    """Build a CTE of every co-rated pair in ``ratings_table``, with its sums and cosine."""
    return f"""{cte_name} AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
           sum(a.rating * b.rating) AS dot, sum(a.rating * a.rating) AS sq_a,
           sum(b.rating * b.rating) AS sq_b, {RATING_COSINE_EXPR} AS cosine
    FROM {ratings_table} a JOIN {ratings_table} b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY ALL)"""


def build_rank_expr(score_col: str, tie_breaker: str, partition_by: str = "") -> str:
    """Build a ``place`` column ranking rows by descending rounded score, optionally partitioned."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    order_clause = f"ORDER BY round({score_col}, 6) DESC NULLS LAST, {tie_breaker}"
    return f"(row_number() OVER ({partition_clause} {order_clause}))::INT AS place"


def tokens(text_col: str) -> str:
    """Build an expression that splits a pipe-delimited string into a list of non-empty tokens."""
    return f"list_filter(string_split(coalesce({text_col}, ''), '|'), lambda token: token <> '')"


def build_cosine_expr(left: str, right: str) -> str:
    """Build a cosine similarity expression for two finite, non-zero vectors of equal length."""
    norms = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"list_dot_product({left}, {right}) / ({norms})"


def build_clusters_cte(movies_table: str) -> str:
    """Build the ``clusters`` CTE, which assigns each movie to its nearest stored centroid.

    ``movies_table`` must have ``movie_id`` and ``genres`` columns.
    """
    return f"""clusters AS (
    SELECT movie_id, genres, cluster_id,
           len(genres) + sum(weight * (weight - 2 * list_contains(genres, genre)::INT)) AS sq_dist
    FROM {movies_table}, genre_centroids
    GROUP BY movie_id, genres, cluster_id
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY round(sq_dist, 12), cluster_id) = 1)"""


# links: each row of pairs as two directed edges, one in each direction.
LINKS_CTE = """links AS (
    SELECT movie_a AS movie_id, movie_b AS neighbour_id, * EXCLUDE (movie_a, movie_b) FROM pairs
    UNION ALL
    SELECT movie_b, movie_a, * EXCLUDE (movie_a, movie_b) FROM pairs)"""

# neighbours: each movie's top 10 links with a positive cosine and enough support.
RANKED_LINKS_CTE = f"""{LINKS_CTE},
neighbours AS (
    SELECT movie_id, {build_rank_expr("cosine", "neighbour_id", "movie_id")},
           neighbour_id, n_common, cosine
    FROM links WHERE n_common >= 5 AND cosine > 0 QUALIFY place <= 10)"""

PAIRS_CTE = f"{FINITE_RATINGS_CTE}, {build_pairs_cte('finite')}"
NEIGHBOURS_CTE = f"{PAIRS_CTE}, {RANKED_LINKS_CTE}"

# catalog: one title and one sorted genre set per movie.
CATALOG_CTE = f"""catalog AS (
    SELECT movie_id, min(title) AS title,
           list_sort(list_distinct(flatten(list({tokens("genres")})))) AS genres
    FROM movies GROUP BY movie_id)"""

# tagged: one row per movie and genre.
MOVIE_GENRES_CTE = f"{CATALOG_CTE}, tagged AS (SELECT movie_id, title, unnest(genres) AS genre FROM catalog)"

CLUSTERS_CTE = f"{CATALOG_CTE}, {build_clusters_cte('catalog')}"

# slots: the catalog's genres with zero-based feature indices, in order of first appearance.
GENRE_INDICES_CTE = f"""slots AS (
    SELECT genre, (row_number() OVER (ORDER BY min((movie_id, position)), genre) - 1)::INT AS slot,
           count(DISTINCT movie_id) AS n_movies
    FROM movies, unnest({tokens("genres")}) WITH ORDINALITY AS t(genre, position)
    GROUP BY genre)"""

# Validation predicates for a vector column named features.
ALL_FINITE_EXPR = "len(list_filter(features, lambda x: isfinite(x))) = len(features)"
ANY_NONZERO_EXPR = "len(list_filter(features, lambda x: x <> 0)) > 0"

# usable: stored vectors with exactly 20 finite values, not all zero.
VALID_VECTORS_CTE = f"""usable AS MATERIALIZED (
    SELECT * FROM movie_vectors WHERE len(features) = 20 AND {ALL_FINITE_EXPR} AND {ANY_NONZERO_EXPR})"""

# held: the last rated movie of each user with at least five movies. training: all other ratings.
HOLDOUT_CTE = f"""{FINITE_RATINGS_CTE},
last_movies AS (
    SELECT user_id, first(movie_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC) AS movie_id
    FROM finite GROUP BY user_id HAVING count(DISTINCT finite.movie_id) >= 5),
held AS (
    SELECT user_id, movie_id, avg(rating) AS actual
    FROM finite JOIN last_movies USING (user_id, movie_id) GROUP BY ALL),
training AS (SELECT * FROM finite ANTI JOIN last_movies USING (user_id, movie_id))"""

# latest_changes: the most recent catalog change for each movie.
LATEST_CHANGES_CTE = f"""latest_changes AS (
    SELECT * REPLACE (list_sort(list_distinct({tokens("genres")})) AS genres)
    FROM catalog_changes
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

# given: deduplicated upsert events with a finite rating.
RATING_UPSERTS_CTE = "given AS (SELECT DISTINCT * FROM rating_events WHERE NOT is_removal AND isfinite(rating))"
