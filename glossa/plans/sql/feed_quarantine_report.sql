WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM feed_lines),
p AS (SELECT regexp_extract(file_name, 'landing/([^/]+)/', 1) AS split, payload,
             regexp_matches(payload, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') AS blank, json_valid(payload) AS valid FROM l),
q AS (SELECT split, blank, valid, CASE WHEN valid AND NOT blank THEN json_type(payload) END AS jt,
             CASE WHEN valid AND NOT blank AND json_type(payload) = 'OBJECT' THEN json_extract(payload, '$.label') END AS lab FROM p),
r AS (SELECT split, CASE WHEN blank THEN 'blank' WHEN NOT valid THEN 'unparsable' WHEN jt <> 'OBJECT' THEN 'not_object'
                         WHEN lab IS NULL OR json_type(lab) = 'NULL' THEN 'no_label'
                         WHEN json_type(lab) IN ('BIGINT', 'UBIGINT') AND CAST(lab AS BIGINT) BETWEEN 1 AND 4 THEN 'ok'
                         WHEN json_type(lab) = 'VARCHAR' AND regexp_matches(trim(CAST(lab ->> '$' AS VARCHAR)), '^[+-]?[0-9]{1,18}$')
                              AND CAST(trim(CAST(lab ->> '$' AS VARCHAR)) AS BIGINT) BETWEEN 1 AND 4 THEN 'ok'
                         ELSE 'bad_label' END AS reason FROM q)
SELECT split, reason, count(*) AS n FROM r GROUP BY ALL
