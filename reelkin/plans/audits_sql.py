"""Reference SQL for the queries in :mod:`reelkin.plans.audits`."""

from reelkin.plans.shared_sql import (
    ALL_FINITE_EXPR,
    ANY_NONZERO_EXPR,
    CATALOG_CTE,
    FINITE_RATINGS_CTE,
)

_ROW_PAIRS_CTE = """row_pairs AS (
    SELECT a.user_id FROM finite a
    JOIN finite b ON a.user_id = b.user_id AND a.movie_id < b.movie_id)"""

USER_COUNT = "SELECT count(DISTINCT user_id) AS n_users FROM ratings"

RATING_MATRIX_PROFILE = f"""
WITH {FINITE_RATINGS_CTE}, {_ROW_PAIRS_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS by_user,
           count(*) OVER (PARTITION BY movie_id) AS by_movie
    FROM finite)
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_cells,
       n_cells / nullif(n_users * n_movies, 0) AS density,
       coalesce(max(by_user), 0) AS max_user_ratings,
       coalesce(max(by_movie), 0) AS max_movie_ratings,
       (SELECT count(*) FROM row_pairs) AS n_row_pairs
FROM counted
"""

RATER_INFLUENCE = f"""
WITH {FINITE_RATINGS_CTE}, {_ROW_PAIRS_CTE},
users AS (
    SELECT user_id, count(*) AS n_ratings,
           (SELECT count(*) FROM row_pairs p WHERE p.user_id = f.user_id) AS n_row_pairs,
           count(*) >= 10 AND count(DISTINCT rating) = 1 AS is_flat
    FROM finite f GROUP BY user_id)
SELECT user_id, row_number() OVER ranked AS place, n_ratings, n_row_pairs,
       sum(n_row_pairs) OVER ranked / nullif(sum(n_row_pairs) OVER (), 0) AS cumulative_share,
       is_flat
FROM users WINDOW ranked AS (ORDER BY n_row_pairs DESC, user_id)
"""

MOVIE_COVERAGE_AUDIT = f"""
WITH {CATALOG_CTE},
rated AS (
    SELECT movie_id, count(*) FILTER (isfinite(rating)) AS n_ratings,
           count(DISTINCT user_id) FILTER (isfinite(rating)) AS n_raters
    FROM ratings GROUP BY movie_id),
listed AS (
    SELECT movie_id, count(*) AS n_rows, count(DISTINCT title) AS n_titles
    FROM movies GROUP BY movie_id)
SELECT movie_id, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_raters, 0) AS n_raters,
       coalesce(n_rows, 0) AS n_catalog_rows, coalesce(n_titles, 0) AS n_titles,
       coalesce(len(genres), 0) AS n_genres,
       CASE WHEN features IS NULL THEN 'missing'
            WHEN len(features) <> 20 THEN 'wrong_length'
            WHEN NOT ({ALL_FINITE_EXPR}) THEN 'not_finite'
            WHEN NOT ({ANY_NONZERO_EXPR}) THEN 'zero'
            ELSE 'ok' END AS vector_state
FROM rated
FULL JOIN listed USING (movie_id)
FULL JOIN catalog USING (movie_id)
FULL JOIN movie_vectors USING (movie_id)
"""
