WITH counts AS (
    SELECT coalesce(university, 'Unknown') AS university, degree_level,
           year(date_accepted) AS year, count(*) AS n
    FROM thesis JOIN thesis_metadata ON thesis_id = id
    WHERE year(date_accepted) BETWEEN 2010 AND 2026 AND degree_level IN ('bachelor', 'master')
    GROUP BY ALL
), calendar AS (
    SELECT DISTINCT university, degree_level, unnest(generate_series(2010, 2026)) AS year FROM counts
)
SELECT university, degree_level, CAST(sum(n) AS BIGINT) AS n_theses,
       regr_slope(coalesce(n, 0), year) AS slope,
       regr_intercept(coalesce(n, 0), year - 2027) AS forecast
FROM calendar LEFT JOIN counts USING (university, degree_level, year)
GROUP BY ALL
