WITH keyed AS (
    SELECT id, date_accepted, trim(regexp_replace(
               replace(replace(lower(COLUMNS(['title', 'authors'])), 'ß', 'ss'), 'ς', 'σ'),
               '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'))
    FROM thesis
    WHERE id IS NOT NULL
)
SELECT id,
       first(id) OVER (PARTITION BY title, authors ORDER BY date_accepted NULLS LAST, id) AS original_id,
       count(*) OVER (PARTITION BY title, authors) AS n_copies
FROM keyed
WHERE title <> '' AND authors <> ''
QUALIFY n_copies > 1
