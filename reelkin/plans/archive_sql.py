"""Reference SQL for the queries in :mod:`reelkin.plans.archive`."""

from reelkin.plans.shared_sql import build_pairs_cte, tokens

_ID_PATTERN = r"' *[+-]?[0-9]{1,18} *'"
_NUMBER_PATTERN = r"' *[+-]?[0-9]{1,18}(\.[0-9]+)? *'"


def _split_fields_sql(table: str) -> str:
    """Build a subquery that splits each line into the list ``f``, dropping trailing empty fields."""
    non_empty_positions = (
        "list_transform(parts, lambda part, i: CASE WHEN part <> '' THEN i ELSE 0 END)"
    )
    return f"""(
        SELECT *, parts[:list_max({non_empty_positions})] AS f
        FROM (SELECT *, string_split(coalesce(raw_line, ''), '::') AS parts FROM {table}))"""


# rating_rows: every rating line with its status and parsed values.
RATING_ROWS_CTE = f"""rating_rows AS (
    SELECT line_id, file_name,
           CASE WHEN replace(coalesce(raw_line, ''), ' ', '') = '' THEN 'blank'
                WHEN len(f) < 3 THEN 'short'
                WHEN NOT regexp_full_match(f[1], {_ID_PATTERN}) THEN 'bad_id'
                WHEN NOT regexp_full_match(f[2], {_ID_PATTERN}) THEN 'bad_id'
                WHEN NOT regexp_full_match(f[3], {_NUMBER_PATTERN}) THEN 'bad_rating'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f[1]::BIGINT END AS user_id,
           CASE WHEN status = 'ok' THEN f[2]::BIGINT END AS movie_id,
           CASE WHEN status = 'ok' THEN f[3]::DOUBLE END AS rating
    FROM {_split_fields_sql("rating_lines")})"""

_MOVIE_ROWS_CTE = f"""movie_rows AS (
    SELECT line_id, f[1]::BIGINT AS movie_id, f[2] AS title, {tokens("f[3]")} AS genres
    FROM {_split_fields_sql("movie_lines")} WHERE len(f) >= 2 AND regexp_full_match(f[1], {_ID_PATTERN})),
appearances AS (
    SELECT movie_id, genre, (line_id, position) AS seen
    FROM movie_rows, unnest(genres) WITH ORDINALITY AS t(genre, position))"""

INGEST_RATING_LINES = (
    f"WITH {RATING_ROWS_CTE} SELECT * EXCLUDE (file_name) FROM rating_rows"
)

SIMILAR_BY_RATINGS = f"""
WITH {RATING_ROWS_CTE}, {build_pairs_cte("rating_rows")}
SELECT movie_a, movie_b, n_common, cosine FROM pairs WHERE 231 IN (movie_a, movie_b)
"""

AUDIT_RATING_FILES = f"""
WITH {RATING_ROWS_CTE},
marked AS (
    SELECT *, line_id > min(line_id) OVER (PARTITION BY user_id, movie_id) AS is_repeat
    FROM rating_rows)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status <> 'ok') AS n_malformed,
       min(line_id) FILTER (status <> 'ok') AS first_malformed,
       count(DISTINCT user_id) AS n_users,
       count(*) FILTER (rating < 0.5 OR rating > 5) AS n_off_scale,
       count(*) FILTER (status = 'ok' AND is_repeat) AS n_repeats
FROM marked GROUP BY file_name
"""

CATALOG_LINES = f"WITH {_MOVIE_ROWS_CTE} SELECT * FROM movie_rows"

INGEST_MOVIE_LINES = f"""
WITH {_MOVIE_ROWS_CTE},
lists AS (
    SELECT movie_id, list(genre ORDER BY seen) AS genres
    FROM (SELECT movie_id, genre, min(seen) AS seen FROM appearances GROUP BY ALL) GROUP BY ALL)
SELECT movie_id, min(nullif(title, '')) AS title, coalesce(lists.genres, []) AS genres,
       count(*) AS n_lines
FROM movie_rows LEFT JOIN lists USING (movie_id) GROUP BY ALL
"""

BUILD_GENRE_FEATURE_FILE = rf"""
WITH {_MOVIE_ROWS_CTE},
vocabulary AS (
    SELECT coalesce(list(genre ORDER BY seen), []) AS entries
    FROM (SELECT genre, min(seen) AS seen FROM appearances GROUP BY genre))
SELECT line_id, movie_id,
       array_to_string(
           [movie_id::VARCHAR, '"' || replace(title, '"', '\"') || '"']
           || list_transform(entries, lambda g: list_contains(genres, g)::INT::VARCHAR),
           '::') AS out_line
FROM movie_rows, vocabulary
"""

INGEST_FEATURE_LINES = f"""
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN f[1]::BIGINT END AS movie_id,
       CASE WHEN status = 'ok' THEN list_resize(f[3:]::DOUBLE[], 18, 0) END AS features
FROM (
    SELECT *, CASE WHEN len(f) < 2 THEN 'short'
                   WHEN NOT regexp_full_match(f[1], {_ID_PATTERN}) THEN 'bad_id'
                   WHEN len(f) > 20 THEN 'too_long'
                   WHEN len(list_filter(f[3:], lambda v: NOT regexp_full_match(v, {_NUMBER_PATTERN}))) > 0
                   THEN 'bad_value'
                   ELSE 'ok' END AS status
    FROM {_split_fields_sql("feature_lines")})
"""
