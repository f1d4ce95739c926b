WITH lab AS (SELECT DISTINCT ON (article_id) * FROM articles WHERE label BETWEEN 1 AND 4),
d AS (SELECT split, label, len(regexp_extract_all(regexp_replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[^\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS n FROM lab)
SELECT split, label, count(*) AS n_docs, sum(CASE WHEN n = 0 THEN 1 ELSE 0 END) AS n_empty, avg(n) AS mean_tokens,
       CAST(max(n) AS INTEGER) AS max_tokens, sum(CASE WHEN n > 128 THEN 1 ELSE 0 END) AS n_over_128
FROM d GROUP BY split, label
