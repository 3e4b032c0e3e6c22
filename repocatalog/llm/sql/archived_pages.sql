WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS first_id
    FROM measured
)
SELECT page_id, payload_bytes, payload_digest,
    if(page_id > first_id, 'revisit', 'response') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM compared
