WITH loaded AS (
    SELECT thesis_id, authors FROM thesis JOIN thesis_metadata ON thesis_id = id
), names AS (
    SELECT thesis_id, true AS is_listed, regexp_replace(
               trim(regexp_replace(unnest(string_split(authors, ';')), '[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g')),
               ' [0-9]{4}-([0-9]{4})?$', '') AS name
    FROM loaded
    UNION
    SELECT thesis_id, false, name
    FROM loaded JOIN thesis_people USING (thesis_id) JOIN people ON person_id = id
    WHERE role = 'author'
), sides AS (
    SELECT thesis_id, name, bool_or(is_listed) AS listed, bool_or(NOT is_listed) AS linked
    FROM names
    WHERE name <> '' OR NOT is_listed
    GROUP BY ALL
)
SELECT thesis_id,
       coalesce(list(name ORDER BY name) FILTER (WHERE NOT linked), []) AS only_listed,
       coalesce(list(name ORDER BY name) FILTER (WHERE NOT listed), []) AS only_linked,
       CAST(count(*) FILTER (WHERE listed AND linked) AS INTEGER) AS n_shared
FROM sides
GROUP BY thesis_id
HAVING NOT bool_and(listed AND linked)
