WITH d AS (SELECT article_id, split, label, regexp_replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c FROM (SELECT DISTINCT ON (article_id) * FROM articles)),
tr AS (SELECT * FROM d WHERE split = 'train' AND c <> ''),
te AS (SELECT * FROM d WHERE split = 'test' AND c <> '')
SELECT te.article_id, count(*) AS n_matches, coalesce(bool_or(tr.label = te.label), false) AS same_label
FROM te JOIN tr ON tr.c = te.c GROUP BY te.article_id
