WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS split(piece)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), windows AS (
    SELECT lang, unnest([words[start:start + 3] FOR start IN range(1, len(words) + 1)]) AS words
    FROM pieces
), frequent AS MATERIALIZED (
    SELECT lang, words[1:width] AS words, count(*) AS f
    FROM windows, unnest([1, 2, 3, 4]) AS widths(width)
    WHERE width <= len(windows.words)
    GROUP BY 1, 2 HAVING count(*) >= 30
), parts AS (
    SELECT lang, words[start:stop] AS words, f
    FROM frequent, unnest([1, 2, 3]) AS starts(start), unnest([2, 3, 4]) AS stops(stop)
    WHERE start < stop AND stop <= len(frequent.words) AND stop - start + 1 < len(frequent.words)
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words)))::INTEGER AS cut
    FROM frequent
    WHERE NOT EXISTS (
        FROM parts
        WHERE parts.lang = frequent.lang AND parts.words = frequent.words
          AND 100 * parts.f::HUGEINT >= 80 * frequent.f::HUGEINT)
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, cut,
           (2000000 * a::HUGEINT // (head.f + rest.f))::BIGINT AS score
    FROM cuts
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[1:cut]
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score, cut
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
