WITH sc AS (SELECT DISTINCT ON (run_id, article_id) run_id, article_id, logits, label_pred FROM scores),
p AS (SELECT run_id, article_id, coalesce(label_pred, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)) AS prediction FROM sc)
SELECT p.run_id, lower(r.model) AS model, p.article_id, p.prediction FROM p LEFT JOIN runs r USING (run_id) WHERE p.prediction IS NOT NULL
