WITH trimmed AS (
    SELECT *, regexp_replace(
               nullif(location, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM searches
), tidy AS (
    SELECT *,
           CASE WHEN text LIKE '% %' AND text NOT LIKE '%/%'
                THEN regexp_replace(text, '[\pZ\t-\r\x1c-\x1f\x85]+', '/', 'g') ELSE text END AS handle
    FROM trimmed
), started AS (
    SELECT search_id, coalesce(
        nullif(url, ''),
        'https://repo.test/simple-search?location=' || replace(url_encode(handle), '%20', '+')
        || '&query=&rpp=' || coalesce(rpp, 25) || '&sort_by=score&order=desc'
        || coalesce('&filtername=dateIssued&filtertype=equals&filterquery=' || year || '&doSearch=Leita', '')
    ) AS start_url
    FROM tidy
)
SELECT search_id, start_url IS NOT NULL AS valid, start_url FROM started
