"""DuckDB reference queries that the tests use to verify corpus job results."""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang,
                 unnest(list_transform(range(1, len(words) - k + 2), lambda i: words[i:i + k - 1]))
                     AS words
          FROM pieces, range(1, 4) AS lengths(k))
    GROUP BY lang, words HAVING count(*) >= 10),
cuts AS (SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM frequent),
scored AS (
    SELECT c.lang, c.words, a, x.f AS l, y.f AS r,
           ((1000000::HUGEINT * a * a) // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c
    JOIN frequent x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN frequent y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
contained AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM frequent WHERE len(words) = 3),
standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM scored s
    WHERE NOT EXISTS (
        FROM contained c WHERE c.lang = s.lang AND c.words = s.words AND 100 * c.f >= 50 * s.a))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing JOIN sizes USING (lang)
QUALIFY rank <= 2000
"""
