"""Reference SQL for the :mod:`reelkin.plans.streams` tables after all input is processed."""

from reelkin.plans.archive_sql import RATING_ROWS_CTE
from reelkin.plans.shared_sql import (
    CATALOG_CTE,
    RATING_UPSERTS_CTE,
    LATEST_CHANGES_CTE,
    NEIGHBOURS_CTE,
    build_clusters_cte,
    build_pairs_cte,
)

_LATEST_RATINGS_CTE = """standing AS (
    SELECT * FROM rating_events WHERE is_removal OR isfinite(rating)
    QUALIFY NOT is_removal AND row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1)"""

ACCEPTED_RATING_LINES = f"""
WITH {RATING_ROWS_CTE} SELECT * EXCLUDE (status) FROM rating_rows WHERE status = 'ok'
"""

MOVIE_RATING_TOTALS = f"""
WITH {_LATEST_RATINGS_CTE}
SELECT movie_id, count(*) AS n_raters, avg(rating) AS mean_rating,
       sum(rating * rating) AS sum_squares
FROM standing GROUP BY movie_id
"""

ANCHOR_SIMILARITY = f"""
WITH {_LATEST_RATINGS_CTE}, {build_pairs_cte("standing")}
SELECT movie_a, movie_b, n_common, cosine FROM pairs WHERE 231 IN (movie_a, movie_b)
"""

TRENDING_MOVIES = f"""
WITH {RATING_UPSERTS_CTE}, {CATALOG_CTE},
daily AS (
    SELECT rated_on, movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
           count(*) FILTER (timezone('UTC', received_at)::DATE > rated_on) AS n_late
    FROM (SELECT *, timezone('UTC', rated_at)::DATE AS rated_on FROM given) GROUP BY 1, 2)
SELECT rated_on,
       (row_number() OVER (PARTITION BY rated_on ORDER BY n_ratings DESC, movie_id))::INT AS place,
       movie_id, title, n_ratings, mean_rating, n_late
FROM daily LEFT JOIN catalog USING (movie_id) QUALIFY place <= 10
"""

SESSION_PAIRS = """
WITH gaps AS (
    SELECT *, epoch(rated_at) - lag(epoch(rated_at)) OVER in_order > 1800 AS follows_pause
    FROM rating_events WHERE NOT is_removal
    WINDOW in_order AS (PARTITION BY user_id ORDER BY rated_at)),
sessions AS (
    SELECT DISTINCT user_id, movie_id, count(*) FILTER (follows_pause) OVER in_order AS session
    FROM gaps WINDOW in_order AS (PARTITION BY user_id ORDER BY rated_at))
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS n_sessions,
       count(DISTINCT user_id) AS n_users
FROM sessions a JOIN sessions b USING (user_id, session) WHERE movie_a < movie_b GROUP BY ALL
"""

REQUEST_ANSWERS = f"""
WITH {NEIGHBOURS_CTE},
answers AS (
    SELECT request_id, list(neighbour_id ORDER BY place) AS ids
    FROM anchor_requests r JOIN neighbours USING (movie_id)
    WHERE NOT EXISTS (FROM finite f WHERE f.user_id = r.user_id AND f.movie_id = neighbour_id)
    GROUP BY request_id)
SELECT request_id, movie_id AS anchor_id, coalesce(ids, []) AS neighbour_ids
FROM anchor_requests LEFT JOIN answers USING (request_id)
"""

REQUEST_FOLLOWUPS = f"""
WITH {RATING_UPSERTS_CTE}
SELECT request_id, count(event_id) AS n_followups,
       first(e.movie_id ORDER BY rated_at, event_id) AS first_movie_id, avg(rating) AS mean_rating
FROM anchor_requests r
LEFT JOIN given e ON e.user_id = r.user_id AND e.movie_id <> r.movie_id
    AND rated_at > requested_at AND rated_at <= requested_at + INTERVAL 3600 SECOND
WHERE r.user_id IS NOT NULL GROUP BY request_id
"""

CLUSTERS_OF_CHANGED_MOVIES = f"""
WITH {LATEST_CHANGES_CTE}, {build_clusters_cte("latest_changes")}
SELECT movie_id, change_id, cluster_id, sq_dist
FROM clusters JOIN latest_changes USING (movie_id) WHERE NOT is_removal
"""
