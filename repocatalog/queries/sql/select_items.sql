WITH lists AS (
    SELECT request_id, coalesce(urls <> '', false) AS by_url,
           string_split(coalesce(nullif(urls, ''), ids), ',') AS pieces
    FROM load_requests
), entries AS (
    SELECT request_id, by_url, generate_subscripts(pieces, 1) AS place, regexp_replace(
               unnest(pieces), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS entry
    FROM lists
), items AS (
    SELECT request_id,
           CAST(row_number() OVER (PARTITION BY request_id ORDER BY place) - 1 AS INTEGER) AS pos,
           CASE WHEN by_url THEN entry ELSE 'https://repo.test/handle/99901/' || entry END AS item_url
    FROM entries
    WHERE entry <> ''
)
SELECT *, TRY_CAST(regexp_extract(item_url, '/handle/[0-9]+/([0-9]+)$', 1) AS BIGINT) AS thesis_id
FROM items
