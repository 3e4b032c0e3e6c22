WITH counts AS (
    SELECT coalesce(university, 'Unknown') AS university, degree_level,
           year(date_accepted) AS year, count(*) AS n
    FROM thesis JOIN thesis_metadata ON thesis_id = id
    WHERE date_accepted IS NOT NULL AND degree_level IN ('bachelor', 'master')
    GROUP BY ALL
), calendar AS (
    SELECT university, degree_level, unnest(generate_series(min(year), max(year))) AS year
    FROM counts
    GROUP BY university, degree_level
), filled AS (
    SELECT university, degree_level, CAST(year AS INTEGER) AS year, coalesce(n, 0) AS thesis_count
    FROM calendar LEFT JOIN counts USING (university, degree_level, year)
)
SELECT *, thesis_count - lag(thesis_count) OVER series AS change,
       (thesis_count - lag(thesis_count) OVER series) / nullif(lag(thesis_count) OVER series, 0) AS growth,
       CAST(sum(thesis_count) OVER series AS BIGINT) AS running_total
FROM filled
WINDOW series AS (PARTITION BY university, degree_level ORDER BY year)
