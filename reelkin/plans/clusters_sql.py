"""Reference SQL for the queries in :mod:`reelkin.plans.clusters`."""

from reelkin.plans.shared_sql import CLUSTERS_CTE, FINITE_RATINGS_CTE, NEIGHBOURS_CTE

ASSIGN_GENRE_CLUSTERS = (
    f"WITH {CLUSTERS_CTE} SELECT movie_id, cluster_id, sq_dist FROM clusters"
)

STORED_CLUSTER_COST = (
    f"WITH {CLUSTERS_CTE} SELECT coalesce(sum(sq_dist), 0) AS wssse FROM clusters"
)

CLUSTER_QUALITY = f"""
WITH {CLUSTERS_CTE},
means AS (
    SELECT a.movie_id, a.cluster_id, b.cluster_id AS other,
           avg(len(a.genres) + len(b.genres) - 2 * len(list_intersect(a.genres, b.genres))) AS mean
    FROM clusters a JOIN clusters b ON a.movie_id <> b.movie_id GROUP BY ALL),
sides AS (
    SELECT cluster_id, min(mean) FILTER (other = cluster_id) AS a,
           min(mean) FILTER (other <> cluster_id) AS b
    FROM means GROUP BY movie_id, cluster_id),
silhouettes AS (
    SELECT cluster_id, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM sides WHERE b IS NOT NULL GROUP BY cluster_id),
sizes AS (
    SELECT cluster_id, count(movie_id) AS n_movies, coalesce(sum(sq_dist), 0) AS cost
    FROM (SELECT DISTINCT cluster_id FROM genre_centroids) LEFT JOIN clusters USING (cluster_id)
    GROUP BY cluster_id)
SELECT cluster_id, n_movies, cost, sum(cost) OVER () AS wssse, silhouette
FROM sizes LEFT JOIN silhouettes USING (cluster_id)
"""

SAME_CLUSTER_RATINGS = f"""
WITH {CLUSTERS_CTE}
SELECT ratings.* FROM ratings JOIN clusters USING (movie_id)
WHERE cluster_id = (SELECT cluster_id FROM clusters WHERE movie_id = 2)
"""

CLUSTER_GENRE_PROFILES = f"""
WITH {FINITE_RATINGS_CTE}, {CLUSTERS_CTE},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS in_cluster, count(*) OVER () AS in_catalog
    FROM clusters),
tagged AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS in_genre
    FROM (SELECT *, unnest(genres) AS genre FROM sized))
SELECT cluster_id, genre, count(DISTINCT movie_id) AS n_movies,
       n_movies / min(in_cluster) AS share, share / min(in_genre / in_catalog) AS lift,
       count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM tagged LEFT JOIN finite USING (movie_id) GROUP BY cluster_id, genre
"""

CLUSTER_FILTER_LOSS = f"""
WITH {NEIGHBOURS_CTE}, {CLUSTERS_CTE}
SELECT a.cluster_id AS from_cluster, b.cluster_id AS to_cluster, count(*) AS n_links,
       count(*) / sum(count(*)) OVER (PARTITION BY a.cluster_id) AS share
FROM neighbours n
JOIN clusters a ON a.movie_id = n.movie_id
JOIN clusters b ON b.movie_id = neighbour_id
GROUP BY 1, 2
"""
