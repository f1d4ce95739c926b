WITH art AS (SELECT DISTINCT ON (article_id) * FROM articles),
lab AS (SELECT article_id, label - 1 AS y, source, published_at, description FROM art WHERE label BETWEEN 1 AND 4),
sc AS (SELECT DISTINCT ON (run_id, article_id) run_id, article_id, logits, label_pred FROM scores),
pred AS (SELECT run_id, article_id, logits,
         coalesce(label_pred, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)) AS prediction FROM sc),
ev AS (SELECT p.run_id, p.article_id, l.y, p.prediction, p.logits, l.source, l.published_at, l.description
       FROM pred p JOIN lab l USING (article_id) WHERE p.prediction IS NOT NULL),
b AS (SELECT run_id, y, prediction, len(regexp_extract_all(regexp_replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[^\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS n FROM ev)
SELECT run_id, CASE WHEN n = 0 THEN '0' WHEN n <= 16 THEN '1-16' WHEN n <= 32 THEN '17-32' WHEN n <= 64 THEN '33-64'
                    WHEN n <= 128 THEN '65-128' ELSE '129+' END AS bucket,
       count(*) AS n, sum(CASE WHEN y = prediction THEN 1 ELSE 0 END) AS n_correct,
       sum(CASE WHEN y = prediction THEN 1 ELSE 0 END) / count(*) AS accuracy FROM b GROUP BY ALL
