WITH links AS (
    SELECT thesis_id, id, keyword_norm, count(*) OVER (PARTITION BY id) AS uses
    FROM thesis_keywords JOIN keywords ON keyword_id = id
)
SELECT a.id AS keyword_a, b.id AS keyword_b, a.keyword_norm AS norm_a, b.keyword_norm AS norm_b,
       count(*) AS n_theses,
       count(*) * (SELECT count(DISTINCT thesis_id) FROM links) / (a.uses * b.uses) AS lift
FROM links AS a JOIN links AS b ON a.thesis_id = b.thesis_id AND a.id < b.id
GROUP BY a.id, b.id, a.keyword_norm, b.keyword_norm, a.uses, b.uses
HAVING count(*) >= 3
