SELECT CAST(year(date_accepted) AS INTEGER) AS year, count(*) AS n
FROM thesis
GROUP BY ALL
ORDER BY year NULLS LAST
