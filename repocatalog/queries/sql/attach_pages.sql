WITH first_captures AS (
    SELECT TRY_CAST(regexp_extract(url, '/handle/[0-9]+/([0-9]+)$', 1) AS BIGINT) AS item, page_id, html
    FROM item_pages
    WHERE html <> ''
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY fetched_at, page_id) = 1
)
SELECT id AS thesis_id, 'https://repo.test/handle/99901/' || id AS item_url,
       CASE WHEN cached.html IS NOT NULL THEN 'cache'
            WHEN captured.html IS NOT NULL THEN 'capture' ELSE 'missing' END AS source,
       CASE WHEN cached.html IS NULL THEN page_id END AS page_id,
       coalesce(cached.html, captured.html) AS html
FROM thesis
LEFT JOIN (SELECT * FROM cached_pages WHERE html <> '') AS cached ON file_name = id || '.html'
LEFT JOIN first_captures AS captured ON item = id
WHERE id IS NOT NULL AND id NOT IN (SELECT thesis_id FROM thesis_metadata)
