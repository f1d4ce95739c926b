WITH art AS (SELECT DISTINCT ON (article_id) * FROM articles),
lab AS (SELECT article_id, label - 1 AS y, source, published_at, description FROM art WHERE label BETWEEN 1 AND 4),
sc AS (SELECT DISTINCT ON (run_id, article_id) run_id, article_id, logits, label_pred FROM scores),
pred AS (SELECT run_id, article_id, logits,
         coalesce(label_pred, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER)) AS prediction FROM sc),
ev AS (SELECT p.run_id, p.article_id, l.y, p.prediction, p.logits, l.source, l.published_at, l.description
       FROM pred p JOIN lab l USING (article_id) WHERE p.prediction IS NOT NULL),
d AS (SELECT article_id, split, label, regexp_replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c FROM (SELECT DISTINCT ON (article_id) * FROM articles)),
tr AS (SELECT * FROM d WHERE split = 'train' AND c <> ''),
te AS (SELECT * FROM d WHERE split = 'test' AND c <> ''),
leaked AS (SELECT DISTINCT te.article_id FROM te JOIN tr ON tr.c = te.c),
rows_ AS (SELECT ev.*, leaked.article_id IS NOT NULL AS leaks FROM ev LEFT JOIN leaked USING (article_id)),
both_ AS (SELECT *, false AS clean FROM rows_ UNION ALL SELECT *, true FROM rows_ WHERE NOT leaks),
cls AS (SELECT clean, run_id, y AS c FROM both_ UNION SELECT clean, run_id, prediction FROM both_),
f AS (SELECT cls.clean, cls.run_id, cls.c, 2.0 * count(*) FILTER (b.y = cls.c AND b.prediction = cls.c)
             / (count(*) FILTER (b.y = cls.c) + count(*) FILTER (b.prediction = cls.c)) AS f1
      FROM cls JOIN both_ b USING (clean, run_id) GROUP BY ALL),
m AS (SELECT clean, run_id, avg(f1) AS macro_f1, (SELECT avg(CAST(y = prediction AS INT)) FROM both_ b WHERE b.clean = f.clean AND b.run_id = f.run_id) AS accuracy
      FROM f GROUP BY clean, run_id),
w AS (SELECT *, row_number() OVER (PARTITION BY clean ORDER BY macro_f1 DESC, run_id DESC) = 1 AS won FROM m)
SELECT a.run_id, (SELECT count(*) FROM rows_ r WHERE r.run_id = a.run_id) AS n, (SELECT count(*) FROM rows_ r WHERE r.run_id = a.run_id AND leaks) AS n_leaked,
       a.accuracy, a.macro_f1, b.accuracy AS clean_accuracy, b.macro_f1 AS clean_macro_f1, a.won AS wins, coalesce(b.won, false) AS clean_wins
FROM w a LEFT JOIN w b ON b.run_id = a.run_id AND b.clean WHERE NOT a.clean
