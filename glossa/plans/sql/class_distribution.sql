WITH lab AS (SELECT DISTINCT ON (article_id) * FROM articles WHERE label BETWEEN 1 AND 4),
c AS (SELECT split, label, count(*) AS n FROM lab GROUP BY split, label)
SELECT c.split, c.label, cn.name AS class_name, c.n, c.n / sum(c.n) OVER (PARTITION BY c.split) AS share
FROM c LEFT JOIN class_names cn ON cn.label = c.label
