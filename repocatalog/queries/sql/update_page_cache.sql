WITH first_captures AS (
    SELECT TRY_CAST(regexp_extract(url, '/handle/[0-9]+/([0-9]+)$', 1) AS BIGINT) || '.html' AS file_name,
           html
    FROM item_pages
    WHERE html <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, page_id) = 1
), added AS (
    SELECT * FROM first_captures
    WHERE file_name IS NOT NULL
      AND file_name NOT IN (SELECT file_name FROM cached_pages WHERE html <> '')
), entries AS (
    SELECT file_name, html, true AS is_new FROM added
    UNION ALL
    SELECT file_name, html, false FROM cached_pages WHERE file_name NOT IN (SELECT file_name FROM added)
)
SELECT file_name, strlen(html) AS n_bytes, sha256(html) AS sha256, is_new FROM entries
