"""Reference SQL for the exact and approximate queries in :mod:`reelkin.plans.pairs`."""

from reelkin.plans.shared_sql import FINITE_RATINGS_CTE, PAIRS_CTE, build_pairs_cte

ALL_PAIR_SIMILARITIES = f"WITH {PAIRS_CTE} SELECT * FROM pairs"

PAIR_SUMS = f"WITH {PAIRS_CTE} SELECT * EXCLUDE (cosine) FROM pairs"

SUPPORTED_PAIR_COSINES = f"""
WITH {PAIRS_CTE}
SELECT movie_a, movie_b, n_common, cosine FROM pairs WHERE n_common >= 5 AND cosine IS NOT NULL
"""

SUPPORTED_PAIRS_OF_ANCHOR = f"{SUPPORTED_PAIR_COSINES} AND 231 IN (movie_a, movie_b)"

_CELL_PAIRS = f"""
WITH {FINITE_RATINGS_CTE},
cells AS (
    SELECT user_id, movie_id, count(*) AS n, sum(rating) AS total, sum(rating * rating) AS squares,
           true AS is_anchor
    FROM finite WHERE movie_id = 231 GROUP BY user_id, movie_id
    UNION ALL
    SELECT user_id, movie_id, 1, rating, rating * rating, false FROM finite)
SELECT user_id, a.movie_id AS movie_a, a.n AS n_a, a.total AS total_a, a.squares AS squares_a,
       b.movie_id AS movie_b, b.n AS n_b, b.total AS total_b, b.squares AS squares_b
FROM cells a JOIN cells b USING (user_id) WHERE a.is_anchor <> b.is_anchor
"""

ANCHOR_CO_RATINGS = f"{_CELL_PAIRS} AND a.is_anchor"

ORDERED_CO_RATINGS = f"{_CELL_PAIRS} AND movie_a < movie_b"

ANCHOR_PAIR_TERMS = f"""
WITH {FINITE_RATINGS_CTE}
SELECT user_id, a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
       sum(a.rating * b.rating) AS dot, sum(a.rating * a.rating) AS sq_a,
       sum(b.rating * b.rating) AS sq_b
FROM finite a JOIN finite b USING (user_id)
WHERE movie_a < movie_b AND 231 IN (movie_a, movie_b) GROUP BY ALL
"""

PEARSON_PAIR_SIMILARITIES = f"""
WITH {FINITE_RATINGS_CTE},
pairs AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_common,
           CASE WHEN count(DISTINCT a.rating) > 1 AND count(DISTINCT b.rating) > 1
                THEN corr(a.rating, b.rating) END AS r
    FROM finite a JOIN finite b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY 1, 2 HAVING n_common >= 5)
SELECT movie_a, movie_b, n_common, CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS correlation,
       correlation * n_common / (n_common + 10) AS shrunk
FROM pairs
"""

AUDIENCE_OVERLAP_PAIRS = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings)),
pairs AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY ALL)
SELECT *, n_both / (n_a + n_b - n_both) AS jaccard,
       n_both * (SELECT count(DISTINCT user_id) FROM ratings) / (n_a * n_b) AS lift
FROM pairs WHERE n_both >= 5
"""

SIMILARITY_DRIFT = f"""
WITH {FINITE_RATINGS_CTE},
older AS (SELECT * FROM finite WHERE rated_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'),
newer AS (SELECT * FROM finite WHERE rated_at >= TIMESTAMPTZ '2023-01-01 00:00:00+00'),
{build_pairs_cte("older", "o")}, {build_pairs_cte("newer", "n")}
SELECT movie_a, movie_b, o.n_common AS n_before, n.n_common AS n_after,
       o.cosine AS cosine_before, n.cosine AS cosine_after,
       round(abs(o.cosine - n.cosine), 6) > 0.05 AS drifted
FROM o JOIN n USING (movie_a, movie_b)
WHERE n_before >= 5 AND n_after >= 5 AND drifted IS NOT NULL
"""

WELL_SUPPORTED_PAIRS = f"""
WITH {PAIRS_CTE}
SELECT movie_a, movie_b, n_common AS est_common, cosine AS est_cosine
FROM pairs WHERE n_common >= 20 AND cosine IS NOT NULL
"""

EXACT_COLUMN_COSINES = f"""
WITH {FINITE_RATINGS_CTE},
means AS (SELECT user_id, movie_id, avg(rating) AS x FROM finite GROUP BY ALL HAVING x <> 0),
units AS (
    SELECT user_id, movie_id, x / sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS x FROM means)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.x * b.x) AS cosine
FROM units a JOIN units b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL
"""
