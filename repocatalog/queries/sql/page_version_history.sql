WITH captures AS (
    SELECT DISTINCT TRY_CAST(regexp_extract(url, '/handle/[0-9]+/([0-9]+)$', 1) AS BIGINT) AS thesis_id,
           page_id, fetched_at, sha256(html) AS sha256
    FROM item_pages
    WHERE html <> ''
), marked AS (
    SELECT *, sha256 IS DISTINCT FROM
           lag(sha256) OVER (PARTITION BY thesis_id ORDER BY fetched_at, page_id) AS is_new
    FROM captures
    WHERE thesis_id IS NOT NULL
), numbered AS (
    SELECT *, count_if(is_new) OVER (PARTITION BY thesis_id ORDER BY fetched_at, page_id) AS version
    FROM marked
)
SELECT thesis_id, CAST(version AS INTEGER) AS version,
       min(page_id) FILTER (WHERE is_new) AS page_id,
       min(fetched_at) AT TIME ZONE 'UTC' AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY thesis_id ORDER BY version) AT TIME ZONE 'UTC' AS valid_to,
       count(*) AS n_captures, sha256
FROM numbered
GROUP BY thesis_id, version, sha256
