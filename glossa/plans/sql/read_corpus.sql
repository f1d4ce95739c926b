SELECT article_id, split, label, label - 1 AS y, description, source
FROM (SELECT DISTINCT ON (article_id) * FROM articles) WHERE label BETWEEN 1 AND 4
