WITH fields AS (
    SELECT coalesce(university, 'Unknown') AS university, coalesce(faculty, 'Unknown') AS faculty,
           unnest(['title_is', 'title_en', 'abstract_is', 'abstract_en', 'sponsor', 'pdf_url']) AS field,
           unnest([title_is, title_en, abstract_is, abstract_en, sponsor, pdf_url]) AS content
    FROM thesis_metadata
)
SELECT university, faculty, field, count(*) AS n_theses, count(content) AS n_filled,
       count(content) / count(*) AS share
FROM fields
GROUP BY ALL
