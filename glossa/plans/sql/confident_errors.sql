WITH art AS (SELECT DISTINCT ON (article_id) * FROM articles),
lab AS (SELECT article_id, label - 1 AS y, source, published_at, description FROM art WHERE label BETWEEN 1 AND 4),
sc AS (SELECT DISTINCT ON (run_id, article_id) run_id, article_id, logits, label_pred FROM scores),
pred AS (SELECT run_id, article_id, logits,
         coalesce(label_pred, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)) AS prediction FROM sc),
ev AS (SELECT p.run_id, p.article_id, l.y, p.prediction, p.logits, l.source, l.published_at, l.description
       FROM pred p JOIN lab l USING (article_id) WHERE p.prediction IS NOT NULL),
c AS (SELECT run_id, article_id, y, prediction,
        exp(logits[prediction + 1] - list_max(logits) - ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits)))))) AS confidence
      FROM ev WHERE logits IS NOT NULL AND y <> prediction),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY confidence DESC, article_id) AS rank FROM c)
SELECT run_id, CAST(rank AS INTEGER) AS rank, article_id, y, prediction, confidence FROM r WHERE rank <= 20
