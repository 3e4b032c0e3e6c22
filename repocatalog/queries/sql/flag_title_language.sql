WITH cleaned AS (
    SELECT id, nullif(trim(regexp_replace(title, '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')), '') AS title
    FROM thesis
    WHERE id IS NOT NULL
)
SELECT *, regexp_matches(lower(title), '[áðéíóúýþæö]') AS is_icelandic FROM cleaned
