WITH spelled AS (
    SELECT trim(regexp_replace(sponsor, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')) AS spelling,
           university, date_accepted
    FROM thesis_metadata LEFT JOIN thesis ON thesis_id = id
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY spelling) AS uses FROM spelled WHERE spelling <> ''
)
SELECT replace(replace(lower(spelling), 'ß', 'ss'), 'ς', 'σ') AS sponsor_key,
       first(spelling ORDER BY uses DESC, spelling) AS sponsor,
       count(*) AS n_theses, count(DISTINCT university) AS n_universities,
       CAST(min(year(date_accepted)) AS INTEGER) AS first_year,
       CAST(max(year(date_accepted)) AS INTEGER) AS last_year
FROM counted
GROUP BY ALL
