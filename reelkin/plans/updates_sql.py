"""Reference SQL for the expected results of the :mod:`reelkin.plans.updates` queries."""

from reelkin.plans.shared_sql import (
    CATALOG_CTE,
    FINITE_RATINGS_CTE,
    RATING_UPSERTS_CTE,
    LATEST_CHANGES_CTE,
    NEIGHBOURS_CTE,
    PAIRS_CTE,
    RANKED_LINKS_CTE,
    GENRE_INDICES_CTE,
    build_pairs_cte,
    tokens,
)

_CURRENT_RATINGS_CTE = f"""{FINITE_RATINGS_CTE},
candidates AS (
    SELECT *, NULL::BIGINT AS event_id, false AS is_removal FROM finite
    UNION ALL
    SELECT user_id, movie_id, rating, rated_at, event_id, is_removal
    FROM rating_events WHERE is_removal OR isfinite(rating)),
current_ratings AS (
    SELECT user_id, movie_id, rating, rated_at, event_id FROM candidates
    QUALIFY NOT is_removal AND row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1)"""

_ACTIVE_MOVIES_CTE = f"""{CATALOG_CTE}, {LATEST_CHANGES_CTE},
live AS (
    SELECT *, 'kept' AS outcome FROM catalog ANTI JOIN latest_changes USING (movie_id)
    UNION ALL
    SELECT movie_id, title, genres,
           CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'replaced' ELSE 'inserted' END
    FROM latest_changes WHERE NOT is_removal)"""

MERGE_RATING_EVENTS = f"WITH {_CURRENT_RATINGS_CTE} SELECT * FROM current_ratings"

MERGE_CATALOG_CHANGES = f"WITH {_ACTIVE_MOVIES_CTE} SELECT * FROM live"

_REMAINING_RATINGS_CTE = f"""{RATING_UPSERTS_CTE},
remaining AS (
    SELECT * FROM (FROM finite UNION ALL SELECT user_id, movie_id, rating, rated_at FROM given) r
    WHERE NOT EXISTS (
        FROM rating_events e
        WHERE is_removal AND e.user_id = r.user_id AND e.movie_id = r.movie_id
          AND (r.rated_at IS NULL OR e.rated_at >= r.rated_at)))"""

UPDATE_PAIR_SIMILARITIES = f"""
WITH {PAIRS_CTE}, {_REMAINING_RATINGS_CTE}, {build_pairs_cte("remaining", "updated")}
SELECT movie_a, movie_b, coalesce(pairs.n_common, 0) AS n_before,
       coalesce(updated.n_common, 0) AS n_common, updated.cosine
FROM pairs FULL JOIN updated USING (movie_a, movie_b)
WHERE pairs.n_common IS DISTINCT FROM updated.n_common
   OR round(pairs.cosine, 6) IS DISTINCT FROM round(updated.cosine, 6)
"""

EXTEND_GENRE_FEATURES = f"""
WITH {GENRE_INDICES_CTE}, {LATEST_CHANGES_CTE},
added AS (
    SELECT genre, min((change_id, position)) AS seen
    FROM catalog_changes, unnest({tokens("genres")}) WITH ORDINALITY AS t(genre, position)
    WHERE NOT is_removal AND genre NOT IN (SELECT genre FROM slots) GROUP BY genre),
vocabulary AS (
    SELECT (SELECT coalesce(list(genre ORDER BY slot), []) FROM slots)
           || (SELECT coalesce(list(genre ORDER BY seen), []) FROM added) AS entries)
SELECT movie_id, list_transform(entries, lambda g: list_contains(genres, g)::DOUBLE) AS features
FROM latest_changes, vocabulary WHERE NOT is_removal
"""

BACKFILL_ANCHOR_SIMILARITY = f"""
WITH {FINITE_RATINGS_CTE},
dated AS (SELECT *, timezone('UTC', rated_at) AS utc FROM finite WHERE rated_at IS NOT NULL),
monthly AS (
    SELECT b.movie_id, date_trunc('month', greatest(a.utc, b.utc))::DATE AS month_start,
           count(*) AS n_new, sum(a.rating * b.rating) AS dot,
           sum(a.rating * a.rating) AS sq_a, sum(b.rating * b.rating) AS sq_b
    FROM dated a JOIN dated b USING (user_id)
    WHERE a.movie_id = 231 AND b.movie_id <> 231 GROUP BY ALL)
SELECT movie_id, month_start, n_new, (sum(n_new) OVER so_far)::BIGINT AS n_common,
       sum(dot) OVER so_far
       / nullif(sqrt(sum(sq_a) OVER so_far * sum(sq_b) OVER so_far), 0) AS cosine
FROM monthly WINDOW so_far AS (PARTITION BY movie_id ORDER BY month_start)
"""

REFRESH_NEIGHBOUR_LISTS = f"""
WITH {_CURRENT_RATINGS_CTE}, {_ACTIVE_MOVIES_CTE},
of_live AS (SELECT * FROM current_ratings SEMI JOIN live USING (movie_id)),
{build_pairs_cte("of_live")}, {RANKED_LINKS_CTE},
lists AS (
    SELECT movie_id, list(neighbour_id ORDER BY place) AS ids, list(cosine ORDER BY place) AS scores
    FROM neighbours GROUP BY movie_id)
SELECT movie_id, coalesce(ids, []) AS neighbour_ids, coalesce(scores, []) AS cosines
FROM live LEFT JOIN lists USING (movie_id)
"""

NEIGHBOUR_LIST_CHURN = f"""
WITH o AS (WITH {NEIGHBOURS_CTE} FROM neighbours),
n AS (WITH {FINITE_RATINGS_CTE}, {_REMAINING_RATINGS_CTE}, {build_pairs_cte("remaining")}, {RANKED_LINKS_CTE} FROM neighbours)
SELECT movie_id, count(*) FILTER (o.place > 0 AND n.place > 0) AS n_kept,
       count(n.place) - n_kept AS n_added, count(o.place) - n_kept AS n_dropped,
       min(neighbour_id) FILTER (o.place = 1)
           IS DISTINCT FROM min(neighbour_id) FILTER (n.place = 1) AS top_changed
FROM o FULL JOIN n USING (movie_id, neighbour_id) GROUP BY movie_id
"""
