WITH links AS (SELECT thesis_id FROM thesis_people UNION ALL SELECT thesis_id FROM thesis_keywords)
SELECT 'null_thesis_id' AS rule, count(*) AS n_rows FROM thesis WHERE id IS NULL
UNION ALL
SELECT 'repeated_key',
       (SELECT count(id) - count(DISTINCT id) FROM thesis)
       + (SELECT count(*) - count(DISTINCT thesis_id) FROM thesis_metadata)
       + (SELECT 2 * count(*) - count(DISTINCT id) - count(DISTINCT (name, year_born)) FROM people)
       + (SELECT count(*) - count(DISTINCT keyword_norm) FROM keywords)
       + (SELECT count(*) - count(DISTINCT (thesis_id, person_id, role)) FROM thesis_people)
       + (SELECT count(*) - count(DISTINCT (thesis_id, keyword_id)) FROM thesis_keywords)
UNION ALL
SELECT 'metadata_without_thesis', count(*) FROM thesis_metadata ANTI JOIN thesis ON thesis_id = id
UNION ALL
SELECT 'metadata_without_links', count(*) FROM thesis_metadata ANTI JOIN links USING (thesis_id)
UNION ALL
SELECT 'link_without_metadata', count(*) FROM links ANTI JOIN thesis_metadata USING (thesis_id)
UNION ALL
SELECT 'link_without_person', count(*) FROM thesis_people ANTI JOIN people ON person_id = id
UNION ALL
SELECT 'link_without_keyword', count(*) FROM thesis_keywords ANTI JOIN keywords ON keyword_id = id
UNION ALL
SELECT 'unused_person', count(*) FROM people ANTI JOIN thesis_people ON person_id = id
UNION ALL
SELECT 'unused_keyword', count(*) FROM keywords ANTI JOIN thesis_keywords ON keyword_id = id
UNION ALL
SELECT 'wrong_keyword_norm', count(*)
FROM keywords
WHERE keyword_norm <> regexp_replace(
    replace(replace(lower(keyword), 'ß', 'ss'), 'ς', 'σ'),
    '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
