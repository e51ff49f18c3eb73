"""Reference SQL for the queries in :mod:`reelkin.plans.neighbours`."""

from reelkin.plans.shared_sql import (
    CATALOG_CTE,
    CLUSTERS_CTE,
    FINITE_RATINGS_CTE,
    LINKS_CTE,
    NEIGHBOURS_CTE,
    PAIRS_CTE,
    build_pairs_cte,
    build_rank_expr,
)

_GENRE_COSINE_EXPR = "len(list_intersect(a.genres, b.genres)) / nullif(sqrt(len(a.genres) * len(b.genres)), 0)"

TOP_TITLES_BY_RATINGS = f"""
WITH {PAIRS_CTE}, {LINKS_CTE}, {CATALOG_CTE}
SELECT {build_rank_expr("cosine", "movie_id")}, movie_id, title, n_common, cosine
FROM links LEFT JOIN catalog USING (movie_id) WHERE neighbour_id = 2 QUALIFY place <= 10
"""

TOP_NEIGHBOURS_BY_RATINGS = f"""
WITH {NEIGHBOURS_CTE}, {CATALOG_CTE}
SELECT n.movie_id, place, neighbour_id, title AS neighbour_title, n_common, cosine
FROM neighbours n LEFT JOIN catalog ON catalog.movie_id = neighbour_id
"""

TOP_NEIGHBOURS_IN_CLUSTER = f"""
WITH {PAIRS_CTE}, {LINKS_CTE}, {CLUSTERS_CTE}
SELECT l.movie_id, {build_rank_expr("cosine", "neighbour_id", "l.movie_id")},
       neighbour_id, a.cluster_id, n_common, cosine
FROM links l
JOIN clusters a ON a.movie_id = l.movie_id
JOIN clusters b ON b.movie_id = neighbour_id AND a.cluster_id = b.cluster_id
WHERE n_common >= 5 AND cosine > 0 QUALIFY place <= 10
"""

ADJUSTED_COSINE_NEIGHBOURS = f"""
WITH {FINITE_RATINGS_CTE},
centred AS (
    SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS rating
    FROM finite),
{build_pairs_cte("centred")}, {LINKS_CTE}
SELECT movie_id, {build_rank_expr("cosine", "neighbour_id", "movie_id")},
       neighbour_id, n_common, cosine AS score
FROM links WHERE n_common >= 5 AND sq_a > 1e-9 AND sq_b > 1e-9 AND round(cosine, 6) > 0
QUALIFY place <= 10
"""

BLENDED_NEIGHBOURS = f"""
WITH {PAIRS_CTE}, {LINKS_CTE}, {CATALOG_CTE},
scored AS (
    SELECT l.movie_id, neighbour_id, n_common, cosine,
           coalesce({_GENRE_COSINE_EXPR}, 0) AS genre_cosine,
           (n_common * cosine + 10 * genre_cosine) / (n_common + 10) AS score
    FROM links l
    LEFT JOIN catalog a ON a.movie_id = l.movie_id
    LEFT JOIN catalog b ON b.movie_id = neighbour_id
    WHERE cosine IS NOT NULL)
SELECT movie_id, {build_rank_expr("score", "neighbour_id", "movie_id")}, * EXCLUDE (movie_id)
FROM scored QUALIFY place <= 10
"""

GENRE_NEIGHBOURS = f"""
WITH {FINITE_RATINGS_CTE}, {CATALOG_CTE},
raters AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM finite GROUP BY movie_id),
scored AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, {_GENRE_COSINE_EXPR} AS cosine,
           coalesce(n, 0) AS n_raters
    FROM catalog a
    JOIN catalog b ON a.movie_id <> b.movie_id AND list_has_any(a.genres, b.genres)
    LEFT JOIN raters ON raters.movie_id = b.movie_id)
SELECT movie_id, {build_rank_expr("cosine", "n_raters DESC, neighbour_id", "movie_id")},
       neighbour_id, cosine, n_raters
FROM scored QUALIFY place <= 10
"""

RATED_NEXT_MOVIES = """
WITH history AS (
    SELECT movie_id,
           lead(movie_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), movie_id) AS next_id
    FROM ratings WHERE rated_at IS NOT NULL GROUP BY user_id, movie_id),
steps AS (
    SELECT movie_id, next_id, count(*) AS n_users FROM history WHERE next_id IS NOT NULL
    GROUP BY ALL)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, next_id))::INT AS place,
       next_id, n_users, n_users / sum(n_users) OVER (PARTITION BY movie_id) AS share
FROM steps QUALIFY place <= 10
"""
