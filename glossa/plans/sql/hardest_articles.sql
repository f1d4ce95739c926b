WITH art AS (SELECT DISTINCT ON (article_id) * FROM articles),
lab AS (SELECT article_id, label - 1 AS y, source, published_at, description FROM art WHERE label BETWEEN 1 AND 4),
sc AS (SELECT DISTINCT ON (run_id, article_id) run_id, article_id, logits, label_pred FROM scores),
pred AS (SELECT run_id, article_id, logits,
         coalesce(label_pred, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)) AS prediction FROM sc),
ev AS (SELECT p.run_id, p.article_id, l.y, p.prediction, p.logits, l.source, l.published_at, l.description
       FROM pred p JOIN lab l USING (article_id) WHERE p.prediction IS NOT NULL),
pa AS (SELECT article_id, y, count(*) AS n_runs, sum(CASE WHEN y <> prediction THEN 1 ELSE 0 END) AS n_wrong FROM ev GROUP BY article_id, y),
v AS (SELECT article_id, prediction, count(*) AS c FROM ev WHERE y <> prediction GROUP BY ALL),
t AS (SELECT article_id, prediction AS top_wrong_prediction FROM
      (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY c DESC, prediction) AS rn FROM v) WHERE rn = 1)
SELECT pa.article_id, pa.y, pa.n_runs, pa.n_wrong, pa.n_wrong / pa.n_runs AS wrong_share, t.top_wrong_prediction
FROM pa LEFT JOIN t USING (article_id) WHERE pa.n_wrong >= 2
