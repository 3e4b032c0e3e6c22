WITH advising AS (
    SELECT thesis_id, person_id, 1 / count(*) OVER (PARTITION BY thesis_id) AS share
    FROM thesis_people
    WHERE role = 'advisor'
), students AS (
    SELECT advising.person_id, count(DISTINCT author.person_id) AS n_students
    FROM advising JOIN thesis_people AS author USING (thesis_id)
    WHERE author.role = 'author' AND author.person_id <> advising.person_id
    GROUP BY ALL
)
SELECT person_id, name, count(*) AS n_theses,
       count(*) FILTER (WHERE degree_level = 'bachelor') AS n_bachelor,
       count(*) FILTER (WHERE degree_level = 'master') AS n_master,
       count(*) FILTER (WHERE degree_level = 'phd') AS n_phd,
       coalesce(n_students, 0) AS n_students, sum(share) AS shared_load,
       CAST(min(year(date_accepted)) AS INTEGER) AS first_year,
       CAST(max(year(date_accepted)) AS INTEGER) AS last_year
FROM advising
JOIN people ON person_id = people.id
LEFT JOIN students USING (person_id)
LEFT JOIN thesis_metadata USING (thesis_id)
LEFT JOIN thesis ON thesis_id = thesis.id
GROUP BY ALL
