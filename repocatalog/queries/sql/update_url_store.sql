SELECT sha256(url) || '.html' AS store_key, url, page_id, strlen(html) AS n_bytes, sha256(html) AS sha256
FROM listing_pages
WHERE html <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) = 1
