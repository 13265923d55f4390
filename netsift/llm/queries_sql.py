"""DuckDB reference queries that independently validate the corpus reports expressible in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents WHERE doc_id IS NOT NULL
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, text_sha256
FROM digests WINDOW equal AS (PARTITION BY text_sha256)
"""

ARCHIVED_CAPTURES_SQL = """
WITH payloads AS (
    SELECT DISTINCT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), judged AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS last_id,
           payload_bytes >= 1000 AND page_id < last_id AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, last_id, NULL) AS refers_to, 1 AS n_requests
FROM judged
"""
