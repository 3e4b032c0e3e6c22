WITH placed AS (
    SELECT thesis_id, coalesce(university, 'Unknown') AS university,
           CAST(year(date_accepted) AS INTEGER) AS year
    FROM thesis JOIN thesis_metadata ON thesis_id = id
    WHERE date_accepted IS NOT NULL
), uses AS (
    SELECT university, year, keyword_id, keyword, count(*) AS n_theses, count(*) / min(total) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY university, year) AS total FROM placed)
    JOIN thesis_keywords USING (thesis_id)
    JOIN keywords ON keyword_id = id
    GROUP BY ALL
)
SELECT university, year,
       CAST(row_number() OVER (PARTITION BY university, year ORDER BY n_theses DESC, keyword_id)
            AS INTEGER) AS rank,
       keyword_id, keyword, n_theses, share
FROM uses
QUALIFY rank <= 10
