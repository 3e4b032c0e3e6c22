WITH captures AS (
    SELECT DISTINCT url, page_id FROM listing_pages
    UNION ALL
    SELECT DISTINCT url, page_id FROM item_pages
)
SELECT url, sha256(url) || '.html' AS store_key,
       TRY_CAST(regexp_extract(url, '/handle/[0-9]+/([0-9]+)$', 1) AS BIGINT) AS item_id,
       count(*) AS n_captures
FROM captures
GROUP BY url
