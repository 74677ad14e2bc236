-- Distances between the sources of each language and the terms that set each source apart.
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 10
), langs AS (
    SELECT lang, sum(n)::HUGEINT AS n, count(*)::HUGEINT AS v FROM kept GROUP BY lang
), used AS (
    SELECT w.lang, w.source, w.term, count(*)::HUGEINT AS n FROM words w JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
    SELECT d.lang, d.source, coalesce(any_value(l.v), 0) AS v, coalesce(sum(u.n), 0)::HUGEINT AS n
    FROM (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents) d
    LEFT JOIN langs l ON l.lang = d.lang LEFT JOIN used u ON u.lang = d.lang AND u.source = d.source GROUP BY ALL
), shares AS (
    SELECT s.lang, s.source, k.term, coalesce(u.n, 0) AS n, 1 + 1000000000 * (coalesce(u.n, 0) + 2) // (s.n + 2 * s.v) AS p
    FROM sources s JOIN kept k ON k.lang = s.lang LEFT JOIN used u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    WHERE x.term IS NULL OR y.term IS NOT NULL GROUP BY ALL
), above AS (
    SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q) // (p + q))::BIGINT AS value
    FROM (SELECT s.*, 1 + 1000000000 * (k.n + 2) // (l.n + 2 * l.v) AS q
          FROM shares s JOIN kept k USING (lang, term) JOIN langs l ON l.lang = s.lang)
    WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM above) QUALIFY part = 'pair' OR rank <= 10
