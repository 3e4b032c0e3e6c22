WITH placed AS (
    SELECT unnest([0, 1, 2, 3]) AS depth, university, faculty, study_category, degree_level
    FROM thesis_metadata
)
SELECT depth,
       CASE WHEN depth >= 1 THEN coalesce(university, 'Unknown') END AS university,
       CASE WHEN depth >= 2 THEN coalesce(faculty, 'Unknown') END AS faculty,
       CASE WHEN depth >= 3 THEN coalesce(study_category, 'Unknown') END AS study_category,
       count(*) AS n_theses,
       count(*) FILTER (WHERE degree_level = 'bachelor') AS n_bachelor,
       count(*) FILTER (WHERE degree_level = 'master') AS n_master,
       count(*) FILTER (WHERE degree_level = 'phd') AS n_phd
FROM placed
GROUP BY ALL
