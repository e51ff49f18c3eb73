"""Reference SQL for the :mod:`reelkin.plans.graphs` queries expressible as a single statement."""

from reelkin.plans.shared_sql import LINKS_CTE, NEIGHBOURS_CTE, PAIRS_CTE

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE {PAIRS_CTE}, {LINKS_CTE},
strong AS MATERIALIZED (SELECT * FROM links WHERE n_common >= 10 AND round(cosine, 6) >= 0.99),
reached(movie_id, origin) AS (
    SELECT movie_id, movie_id FROM finite
    UNION
    SELECT neighbour_id, origin FROM reached JOIN strong USING (movie_id)
    WHERE origin < neighbour_id)
SELECT movie_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY movie_id
"""

ANCHOR_REACH = f"""
WITH RECURSIVE {NEIGHBOURS_CTE},
clicks AS MATERIALIZED (SELECT movie_id, neighbour_id FROM neighbours),
reached(movie_id, hops, via_id) USING KEY (movie_id) AS (
    SELECT DISTINCT movie_id, 0, NULL::BIGINT FROM finite WHERE movie_id = 2
    UNION ALL
    SELECT neighbour_id, min(hops) + 1, min(movie_id)
    FROM reached JOIN clicks USING (movie_id)
    WHERE neighbour_id NOT IN (SELECT movie_id FROM recurring.reached)
    GROUP BY neighbour_id)
SELECT * FROM reached
"""
