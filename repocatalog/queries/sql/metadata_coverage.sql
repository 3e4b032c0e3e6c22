WITH listed AS (
    SELECT EXISTS (SELECT 1 FROM thesis_metadata WHERE thesis_id = id) AS is_loaded FROM thesis
)
SELECT count(*) AS total_thesis,
       count(*) FILTER (WHERE is_loaded) AS with_metadata,
       count(*) FILTER (WHERE NOT is_loaded) AS missing_metadata
FROM listed
