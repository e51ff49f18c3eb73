"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS later_id FROM payloads
),
records AS (SELECT *, CASE WHEN strlen(payload) >= 1000 THEN later_id END AS refers_to FROM ranked)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM records
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 18)) AS start FROM texts),
copies AS (
    SELECT doc_id, start FROM starts
    QUALIFY row_number() OVER (
        PARTITION BY array_to_string(words[start:start + 19], ' ') ORDER BY doc_id, start
    ) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM copies),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remaining
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remaining, '')) AS kept_sha256
FROM documents JOIN texts USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE CASE WHEN a.vec_id <> b.vec_id AND len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) END >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
),
components AS (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id),
degrees AS (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN degrees USING (vec_id)
"""
