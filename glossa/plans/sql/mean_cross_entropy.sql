WITH lab AS (SELECT DISTINCT ON (article_id) article_id, label - 1 AS y FROM articles WHERE label BETWEEN 1 AND 4),
sc AS (SELECT DISTINCT ON (run_id, article_id) run_id, article_id, logits FROM scores WHERE logits IS NOT NULL),
r AS (SELECT run_id, list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) - logits[y + 1] AS loss
      FROM sc JOIN lab USING (article_id))
SELECT run_id, count(*) AS n, avg(loss) AS loss FROM r GROUP BY run_id
