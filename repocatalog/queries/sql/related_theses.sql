WITH links AS (SELECT *, count(*) OVER (PARTITION BY thesis_id) AS size FROM thesis_keywords)
SELECT a.thesis_id AS thesis_a, b.thesis_id AS thesis_b, CAST(count(*) AS INTEGER) AS n_shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM links AS a JOIN links AS b ON a.keyword_id = b.keyword_id AND a.thesis_id < b.thesis_id
GROUP BY a.thesis_id, b.thesis_id, a.size, b.size
HAVING count(*) >= 3 AND 5 * count(*) >= 3 * (a.size + b.size - count(*))
