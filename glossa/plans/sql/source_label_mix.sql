WITH lab AS (SELECT DISTINCT ON (article_id) * FROM articles WHERE label BETWEEN 1 AND 4),
c AS (SELECT source, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_label_1, sum(CASE WHEN label = 2 THEN 1 ELSE 0 END) AS n_label_2,
             sum(CASE WHEN label = 3 THEN 1 ELSE 0 END) AS n_label_3, sum(CASE WHEN label = 4 THEN 1 ELSE 0 END) AS n_label_4
      FROM lab GROUP BY source)
SELECT *, n_label_1 + n_label_2 + n_label_3 + n_label_4 AS n,
       greatest(n_label_1, n_label_2, n_label_3, n_label_4) / (n_label_1 + n_label_2 + n_label_3 + n_label_4) AS top_share
FROM c
