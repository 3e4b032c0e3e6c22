WITH captures AS (
    SELECT DISTINCT page_id, fetched_at, coalesce(strlen(html), 0) AS size,
           TRY_CAST(regexp_extract(url, '/handle/[0-9]+/([0-9]+)$', 1) AS BIGINT) AS item
    FROM item_pages
)
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_captures,
       count(*) FILTER (WHERE size = 0) AS n_failed,
       count(*) FILTER (WHERE item IS NULL) AS n_bad_url,
       count(DISTINCT item) FILTER (WHERE size > 0) AS n_items,
       CAST(sum(size) AS BIGINT) AS n_bytes
FROM captures
GROUP BY ALL
