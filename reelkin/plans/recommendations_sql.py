"""Reference SQL for the queries in :mod:`reelkin.plans.recommendations`."""

from reelkin.plans.shared_sql import (
    FINITE_RATINGS_CTE,
    HOLDOUT_CTE,
    LINKS_CTE,
    NEIGHBOURS_CTE,
    PAIRS_CTE,
    RANKED_LINKS_CTE,
    VALID_VECTORS_CTE,
    build_cosine_expr,
    build_pairs_cte,
    build_rank_expr,
)

ITEM_BASED_RECOMMENDATIONS = f"""
WITH {NEIGHBOURS_CTE},
contributions AS (
    SELECT user_id, neighbour_id AS movie_id, f.movie_id AS source, sum(cosine * rating) AS amount
    FROM finite f JOIN neighbours USING (movie_id) GROUP BY 1, 2, 3),
scored AS (
    SELECT user_id, movie_id, sum(amount) AS score,
           first(source ORDER BY round(amount, 6) DESC, source) AS because_of
    FROM contributions ANTI JOIN finite USING (user_id, movie_id) GROUP BY ALL)
SELECT user_id, {build_rank_expr("score", "movie_id", "user_id")}, movie_id, score, because_of
FROM scored QUALIFY place <= 10
"""

ITEM_BASED_HOLDOUT_PREDICTIONS = f"""
WITH {HOLDOUT_CTE}, {build_pairs_cte("training")}, {LINKS_CTE},
evidence AS (
    SELECT user_id, cosine, rating
    FROM held
    JOIN training USING (user_id)
    JOIN links ON links.movie_id = held.movie_id AND neighbour_id = training.movie_id
    WHERE n_common >= 5 AND cosine > 0)
SELECT user_id, movie_id, actual, sum(cosine * rating) / sum(cosine) AS predicted,
       count(rating) AS n_used
FROM held LEFT JOIN evidence USING (user_id) GROUP BY ALL
"""

NEIGHBOUR_HIT_RATE = f"""
WITH {HOLDOUT_CTE}, {build_pairs_cte("training")}, {RANKED_LINKS_CTE},
scored AS (
    SELECT 'neighbours' AS method, user_id, neighbour_id AS movie_id, sum(cosine * rating) AS score
    FROM training JOIN neighbours USING (movie_id) GROUP BY user_id, neighbour_id
    UNION ALL
    SELECT 'popular', user_id, chart.movie_id, n
    FROM held, (SELECT movie_id, count(*) AS n FROM training GROUP BY movie_id) chart),
listed AS (
    SELECT *, {build_rank_expr("score", "movie_id", "method, user_id")}
    FROM scored ANTI JOIN training USING (user_id, movie_id) QUALIFY place <= 10),
hits AS (SELECT * FROM listed JOIN held USING (user_id, movie_id))
SELECT method, n_users, count(place) AS n_hits,
       coalesce(sum(1 / place), 0) / nullif(n_users, 0) AS mrr
FROM (SELECT unnest(['neighbours', 'popular']) AS method, (SELECT count(*) FROM held) AS n_users)
LEFT JOIN hits USING (method) GROUP BY method, n_users
"""

SLOPE_ONE_PREDICTIONS = f"""
WITH {FINITE_RATINGS_CTE},
cases AS (SELECT DISTINCT user_id, movie_id FROM anchor_requests WHERE user_id IS NOT NULL),
deviations AS (
    SELECT t.movie_id, s.movie_id AS source, count(*) AS n, avg(t.rating - s.rating) AS dev
    FROM finite t JOIN finite s ON t.user_id = s.user_id AND t.movie_id <> s.movie_id
    GROUP BY ALL),
evidence AS (
    SELECT user_id, cases.movie_id, n, rating + dev AS guess
    FROM cases
    JOIN finite USING (user_id)
    JOIN deviations d ON d.movie_id = cases.movie_id AND source = finite.movie_id)
SELECT user_id, movie_id, coalesce(sum(n), 0)::BIGINT AS support,
       sum(n * guess) / sum(n) AS predicted
FROM cases LEFT JOIN evidence USING (user_id, movie_id) GROUP BY ALL
"""

NEIGHBOUR_EXPOSURE = f"""
WITH {NEIGHBOURS_CTE},
mutual AS (
    SELECT a.movie_id FROM neighbours a
    JOIN neighbours b ON a.movie_id = b.neighbour_id AND a.neighbour_id = b.movie_id)
SELECT movie_id, count(*) AS n_ratings,
       (SELECT count(*) FROM neighbours n WHERE n.movie_id = f.movie_id) AS n_neighbours,
       (SELECT count(*) FROM neighbours n WHERE n.neighbour_id = f.movie_id) AS n_listed,
       (SELECT count(*) FROM mutual m WHERE m.movie_id = f.movie_id) AS n_mutual
FROM finite f GROUP BY movie_id
"""

SIMILARITY_METHOD_AGREEMENT = f"""
WITH {PAIRS_CTE}, {LINKS_CTE}, {VALID_VECTORS_CTE},
kept AS (
    SELECT l.movie_id, neighbour_id, cosine, {build_cosine_expr("a.features", "b.features")} AS by_vector
    FROM links l
    JOIN usable a ON a.movie_id = l.movie_id
    JOIN usable b ON b.movie_id = neighbour_id
    WHERE n_common >= 5 AND cosine IS NOT NULL),
r AS (SELECT *, {build_rank_expr("cosine", "neighbour_id", "movie_id")} FROM kept),
v AS (SELECT *, {build_rank_expr("by_vector", "neighbour_id", "movie_id")} FROM kept)
SELECT movie_id, count(*) AS n_partners,
       count(*) FILTER (r.place <= 10 AND v.place <= 10) AS n_shared,
       1 - 6 * sum(pow(r.place - v.place, 2)) / (n_partners * (pow(n_partners, 2) - 1)) AS spearman
FROM r JOIN v USING (movie_id, neighbour_id) GROUP BY movie_id HAVING n_partners >= 20
"""
