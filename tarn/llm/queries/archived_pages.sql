-- What the archive must hold, computed from the pages without writing one.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *,
        payload_bytes >= 100 AND row_number() OVER equal_payloads > 1 AS is_revisit,
        first_value(page_id) OVER equal_payloads AS original
    FROM payloads
    WINDOW equal_payloads AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to
FROM ranked
