WITH art AS (SELECT DISTINCT ON (article_id) * FROM articles WHERE label BETWEEN 1 AND 4),
tr AS (SELECT * FROM art WHERE split = 'train'),
cls AS (SELECT label, count(*) AS n_c FROM tr GROUP BY label),
tot AS (SELECT sum(n_c) AS n, CAST(ceil(sum(n_c) * 0.1) AS BIGINT) AS d FROM cls),
q AS (SELECT label, ((SELECT d FROM tot) * n_c) // (SELECT n FROM tot) AS q,
             ((SELECT d FROM tot) * n_c) % (SELECT n FROM tot) AS rem FROM cls),
q2 AS (SELECT label, q + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= (SELECT d FROM tot) - sum(q) OVER () THEN 1 ELSE 0 END AS quota FROM q),
ranked AS (SELECT article_id, label, row_number() OVER (PARTITION BY label ORDER BY md5('1337:' || CAST(article_id AS VARCHAR)), article_id) AS rn FROM tr),
split AS (SELECT a.article_id, a.label, CAST(a.label - 1 AS INTEGER) AS y,
  CASE WHEN a.split = 'train' AND r.rn <= q2.quota THEN 'dev' ELSE a.split END AS split, a.description
  FROM art a LEFT JOIN ranked r USING (article_id) LEFT JOIN q2 ON q2.label = a.label),
d AS (SELECT article_id, regexp_extract_all(regexp_replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[^\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS t FROM split WHERE split = 'train'),
x AS (SELECT article_id, unnest(t) AS token, unnest(generate_series(0, len(t) - 1)) AS off FROM d),
c AS (SELECT token, count(*) AS freq, min(CAST(article_id AS HUGEINT) * 4294967296 + off) AS first_seen FROM x GROUP BY token),
top AS (SELECT token, freq, row_number() OVER (ORDER BY freq DESC, first_seen) + 1 AS token_id FROM c ORDER BY freq DESC, first_seen LIMIT 9998)
SELECT CAST(token_id AS INTEGER) AS token_id, token, freq FROM top
UNION ALL SELECT 0, '<pad>', 0 UNION ALL SELECT 1, '<unk>', 0
