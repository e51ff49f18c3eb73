"""Reference SQL for the expected results of the :mod:`reelkin.plans.vectors` queries."""

from reelkin.plans.shared_sql import (
    ALL_FINITE_EXPR,
    ANY_NONZERO_EXPR,
    CATALOG_CTE,
    PAIRS_CTE,
    VALID_VECTORS_CTE,
    build_cosine_expr,
    build_rank_expr,
)

_NULLABLE_VECTORS_CTE = f"""directed AS MATERIALIZED (
    SELECT movie_id, CASE WHEN {ALL_FINITE_EXPR} AND {ANY_NONZERO_EXPR} THEN features END AS v
    FROM movie_vectors)"""

_VECTOR_COSINE_EXPR = (
    f"CASE WHEN len(a.v) = len(b.v) THEN {build_cosine_expr('a.v', 'b.v')} END"
)

_ANCHOR_SCORES_CTE = f"""{_NULLABLE_VECTORS_CTE},
scores AS (
    SELECT b.movie_id, {_VECTOR_COSINE_EXPR} AS cosine FROM directed a, directed b WHERE a.movie_id = 2)"""

ANCHOR_VECTOR = "SELECT * FROM movie_vectors WHERE movie_id = 2"

COSINES_TO_ANCHOR = f"WITH {_ANCHOR_SCORES_CTE} SELECT * FROM scores"

TITLED_COSINES_TO_ANCHOR = f"""
WITH {_ANCHOR_SCORES_CTE}, {CATALOG_CTE}
SELECT movie_id, title, cosine FROM scores LEFT JOIN catalog USING (movie_id)
"""

NEAREST_VECTORS = f"""
SELECT {build_rank_expr("cosine", "movie_id")}, * FROM ({COSINES_TO_ANCHOR}) QUALIFY place <= 10
"""

NEAREST_BY_VECTOR = f"""
SELECT {build_rank_expr("cosine", "movie_id")}, * FROM ({TITLED_COSINES_TO_ANCHOR}) QUALIFY place <= 10
"""

PAIR_VECTOR_COSINES = f"""
WITH {PAIRS_CTE}, {_NULLABLE_VECTORS_CTE}
SELECT movie_a, movie_b, cosine, {_VECTOR_COSINE_EXPR} AS vector_cosine
FROM pairs
LEFT JOIN directed a ON a.movie_id = movie_a
LEFT JOIN directed b ON b.movie_id = movie_b
WHERE n_common >= 5 AND cosine IS NOT NULL
"""

REQUEST_NEIGHBOURS_BY_VECTOR = f"""
WITH {VALID_VECTORS_CTE}, {CATALOG_CTE},
scores AS (
    SELECT a.movie_id AS anchor_id, b.movie_id, {build_cosine_expr("a.features", "b.features")} AS cosine
    FROM usable a, usable b WHERE a.movie_id IN (SELECT movie_id FROM anchor_requests))
SELECT anchor_id, {build_rank_expr("cosine", "movie_id", "anchor_id")}, movie_id, title, cosine
FROM scores LEFT JOIN catalog USING (movie_id) QUALIFY place <= 10
"""

VECTOR_COPY_GROUPS = f"""
WITH {VALID_VECTORS_CTE}
SELECT a.movie_id, min(b.movie_id) AS original_id, count(*) AS n_copies
FROM usable a, usable b WHERE round({build_cosine_expr("a.features", "b.features")}, 6) >= 1
GROUP BY a.movie_id HAVING n_copies > 1
"""
