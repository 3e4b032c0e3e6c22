WITH files AS (
    SELECT TRY_CAST(regexp_extract(file_name, '^[0-9]+') AS BIGINT) AS thesis_id, * FROM cached_pages
)
SELECT thesis_id, 'https://repo.test/handle/99901/' || thesis_id AS url,
       strlen(html) AS n_bytes, sha256(html) AS sha256
FROM files
WHERE file_name = thesis_id || '.html' AND html <> ''
