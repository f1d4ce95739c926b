WITH art AS (SELECT DISTINCT ON (article_id) * FROM articles),
lab AS (SELECT article_id, label - 1 AS y, source, published_at, description FROM art WHERE label BETWEEN 1 AND 4),
sc AS (SELECT DISTINCT ON (run_id, article_id) run_id, article_id, logits, label_pred FROM scores),
pred AS (SELECT run_id, article_id, logits,
         coalesce(label_pred, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)) AS prediction FROM sc),
ev AS (SELECT p.run_id, p.article_id, l.y, p.prediction, p.logits, l.source, l.published_at, l.description
       FROM pred p JOIN lab l USING (article_id) WHERE p.prediction IS NOT NULL),
cnt AS (SELECT run_id, y, prediction, count(*) AS n FROM ev GROUP BY ALL),
cls AS (SELECT DISTINCT run_id, y AS c FROM cnt UNION SELECT DISTINCT run_id, prediction FROM cnt),
grid AS (SELECT a.run_id, a.c AS y, b.c AS prediction FROM cls a JOIN cls b USING (run_id)),
dense AS (SELECT g.run_id, g.y, g.prediction, coalesce(cnt.n, 0) AS n FROM grid g LEFT JOIN cnt USING (run_id, y, prediction)),
pc AS (SELECT c.run_id, c.c,
         (SELECT sum(n) FROM dense d WHERE d.run_id = c.run_id AND d.y = c.c) AS support,
         (SELECT sum(n) FROM dense d WHERE d.run_id = c.run_id AND d.prediction = c.c) AS n_pred,
         (SELECT sum(n) FROM dense d WHERE d.run_id = c.run_id AND d.y = c.c AND d.prediction = c.c) AS tp
       FROM cls c),
f AS (SELECT run_id, avg(coalesce(2.0 * tp / nullif(support + n_pred, 0), 0)) AS macro_f1 FROM pc GROUP BY run_id)
SELECT f.run_id, lower(r.model) AS model, f.macro_f1 FROM f LEFT JOIN runs r USING (run_id) ORDER BY f.macro_f1 DESC, f.run_id DESC LIMIT 1
