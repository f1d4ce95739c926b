WITH lab AS (SELECT DISTINCT ON (article_id) * FROM articles WHERE label BETWEEN 1 AND 4 AND split = 'train'),
x AS (SELECT label, unnest(regexp_extract_all(regexp_replace(regexp_replace(lower(coalesce(description, '')), '[^a-z0-9\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g'), '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[^\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS token FROM lab),
c AS (SELECT label, token, count(*) AS n FROM x GROUP BY label, token),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, token) AS rank FROM c)
SELECT r.label, cn.name AS class_name, CAST(r.rank AS INTEGER) AS rank, r.token, r.n FROM r LEFT JOIN class_names cn ON cn.label = r.label WHERE r.rank <= 20
