SELECT article_id, label, CASE WHEN label BETWEEN 1 AND 4 THEN label - 1 END AS y
FROM (SELECT DISTINCT ON (article_id) * FROM articles)
