"""Reference SQL for the exact and approximate queries in :mod:`reelkin.plans.genres`."""

from reelkin.plans.shared_sql import (
    CATALOG_CTE,
    FINITE_RATINGS_CTE,
    GENRE_INDICES_CTE,
    MOVIE_GENRES_CTE,
    build_rank_expr,
    tokens,
)

_VOCABULARY_CTE = f"""{GENRE_INDICES_CTE},
vocabulary AS (SELECT coalesce(list(genre ORDER BY slot), []) AS entries FROM slots)"""

_GENRE_FLAGS_EXPR = (
    "list_transform(entries, lambda g: list_contains(genres, g)::DOUBLE) AS features"
)

GENRE_LISTS = f"SELECT movie_id, title, {tokens('genres')} AS genres FROM movies"

GENRE_FLAGS = f"""
WITH {_VOCABULARY_CTE} SELECT movie_id, title, {_GENRE_FLAGS_EXPR} FROM ({GENRE_LISTS}), vocabulary
"""

GENRE_FEATURE_TABLE = f"""
WITH {CATALOG_CTE}, {_VOCABULARY_CTE} SELECT movie_id, {_GENRE_FLAGS_EXPR} FROM catalog, vocabulary
"""

GENRE_VOCABULARY = f"WITH {GENRE_INDICES_CTE} SELECT * FROM slots"

GENRE_TOP_MOVIES = f"""
WITH {FINITE_RATINGS_CTE}, {MOVIE_GENRES_CTE},
scored AS (
    SELECT movie_id, count(*) AS n_ratings,
           (sum(rating) + 10 * (SELECT avg(rating) FROM finite)) / (count(*) + 10) AS score
    FROM finite GROUP BY movie_id)
SELECT genre, {build_rank_expr("score", "movie_id", "genre")}, movie_id, title, n_ratings, score
FROM scored JOIN tagged USING (movie_id) QUALIFY place <= 10
"""

USER_GENRE_PROFILES = f"""
WITH {FINITE_RATINGS_CTE}, {MOVIE_GENRES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_all FROM finite)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) / min(n_all) AS share
FROM counted JOIN tagged USING (movie_id) GROUP BY user_id, genre
"""

EXACT_GENRE_AUDIENCE = f"""
WITH {FINITE_RATINGS_CTE}, {MOVIE_GENRES_CTE},
dated AS (
    SELECT *, row_number() OVER () AS row_id, year(timezone('UTC', rated_at))::INT AS rated_year
    FROM finite WHERE rated_at IS NOT NULL)
SELECT genre, rated_year, count(DISTINCT row_id) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM dated JOIN tagged USING (movie_id) GROUP BY CUBE (genre, rated_year) HAVING n_ratings > 0
"""
