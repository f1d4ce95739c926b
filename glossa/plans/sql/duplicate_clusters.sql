WITH d AS (SELECT article_id, split, label, regexp_replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c
  FROM (SELECT DISTINCT ON (article_id) * FROM articles)),
k AS (SELECT c, min(article_id) AS cluster_id, count(*) AS n_articles, count(DISTINCT CASE WHEN split IN ('train', 'test') THEN split END) = 2 AS crosses_splits,
  count(DISTINCT CASE WHEN label BETWEEN 1 AND 4 THEN label END) >= 2 AS conflicting FROM d WHERE c <> '' GROUP BY c HAVING count(*) > 1)
SELECT cluster_id, article_id, split, label, n_articles, crosses_splits, conflicting FROM d JOIN k USING (c)
