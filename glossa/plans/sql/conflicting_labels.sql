WITH d AS (SELECT article_id, label, regexp_replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c FROM (SELECT DISTINCT ON (article_id) * FROM articles WHERE label BETWEEN 1 AND 4))
SELECT c AS cleaned, count(*) AS n_articles, list_sort(list_distinct(list(label))) AS labels, min(article_id) AS min_article_id
FROM d WHERE c <> '' GROUP BY c HAVING count(DISTINCT label) >= 2
