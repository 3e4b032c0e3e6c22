SELECT CAST(year(date_accepted) AS INTEGER) AS year, coalesce(university, 'Unknown') AS university,
       degree_level, count(*) AS thesis_count
FROM thesis JOIN thesis_metadata ON thesis_id = id
WHERE date_accepted IS NOT NULL AND degree_level IN ('bachelor', 'master')
GROUP BY ALL
ORDER BY ALL
