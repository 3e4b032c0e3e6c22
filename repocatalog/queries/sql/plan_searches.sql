WITH trimmed AS (
    SELECT name,
           regexp_replace(location, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM collections
    WHERE location <> ''
), tidy AS (
    SELECT name,
           CASE WHEN text LIKE '% %' AND text NOT LIKE '%/%'
                THEN regexp_replace(text, '[\pZ\t-\r\x1c-\x1f\x85]+', '/', 'g') ELSE text END AS location
    FROM trimmed
)
SELECT name, CAST(year AS INTEGER) AS year, location,
       'https://repo.test/simple-search?location=' || replace(url_encode(location), '%20', '+')
       || '&query=&rpp=25&sort_by=score&order=desc'
       || '&filtername=dateIssued&filtertype=equals&filterquery=' || year || '&doSearch=Leita' AS url
FROM (SELECT *, unnest(generate_series(2010, 2026)) AS year FROM tidy)
