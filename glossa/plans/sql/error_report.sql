WITH art AS (SELECT DISTINCT ON (article_id) * FROM articles),
lab AS (SELECT article_id, label - 1 AS y, source, published_at, description FROM art WHERE label BETWEEN 1 AND 4),
sc AS (SELECT DISTINCT ON (run_id, article_id) run_id, article_id, logits, label_pred FROM scores),
pred AS (SELECT run_id, article_id, logits,
         coalesce(label_pred, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)) AS prediction FROM sc),
ev AS (SELECT p.run_id, p.article_id, l.y, p.prediction, p.logits, l.source, l.published_at, l.description
       FROM pred p JOIN lab l USING (article_id) WHERE p.prediction IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY md5('1337:' || CAST(article_id AS VARCHAR)), article_id) AS rn FROM ev WHERE y <> prediction)
SELECT run_id, article_id AS pos, a.name AS true_label, b.name AS predicted_label, article_id AS row_index, description
FROM r LEFT JOIN class_names a ON a.label = r.y + 1 LEFT JOIN class_names b ON b.label = r.prediction + 1 WHERE rn <= 10
