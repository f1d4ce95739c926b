WITH art AS (SELECT DISTINCT ON (article_id) * FROM articles),
lab AS (SELECT article_id, label - 1 AS y, source, published_at, description FROM art WHERE label BETWEEN 1 AND 4),
sc AS (SELECT DISTINCT ON (run_id, article_id) run_id, article_id, logits, label_pred FROM scores),
pred AS (SELECT run_id, article_id, logits,
         coalesce(label_pred, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)) AS prediction FROM sc),
ev AS (SELECT p.run_id, p.article_id, l.y, p.prediction, p.logits, l.source, l.published_at, l.description
       FROM pred p JOIN lab l USING (article_id) WHERE p.prediction IS NOT NULL)
SELECT ev.run_id, lower(r.model) AS model, count(*) AS n, sum(CASE WHEN y = prediction THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN y = prediction THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM ev LEFT JOIN runs r USING (run_id) GROUP BY ev.run_id, r.model
