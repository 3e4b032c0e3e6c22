WITH advising AS (
    SELECT thesis_id, person_id, count(*) OVER (PARTITION BY person_id) AS total
    FROM thesis_people
    WHERE role = 'advisor'
)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS n_theses,
       count(*) / (min(a.total) + min(b.total) - count(*)) AS overlap,
       count(DISTINCT university) AS n_universities
FROM advising AS a
JOIN advising AS b USING (thesis_id)
LEFT JOIN thesis_metadata USING (thesis_id)
WHERE a.person_id < b.person_id
GROUP BY ALL
