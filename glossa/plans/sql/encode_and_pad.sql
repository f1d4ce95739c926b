WITH v AS (SELECT token, token_id FROM vocab_entries WHERE vocab_id = 1),
d AS (SELECT article_id, regexp_extract_all(regexp_replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[^\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+') AS t FROM (SELECT DISTINCT ON (article_id) * FROM articles)),
x AS (SELECT article_id, unnest(t[1:128]) AS token, unnest(generate_series(1, len(t[1:128]))) AS p FROM d),
e AS (SELECT x.article_id, list(coalesce(v.token_id, 1) ORDER BY x.p) AS ids FROM x LEFT JOIN v USING (token) GROUP BY x.article_id)
SELECT d.article_id, CAST(list_concat(coalesce(e.ids, []), list_transform(range(128 - len(coalesce(e.ids, []))), lambda i: 0)) AS INTEGER[]) AS ids,
       CAST(len(d.t) AS INTEGER) AS n_tokens
FROM d LEFT JOIN e USING (article_id)
