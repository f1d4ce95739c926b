SELECT run_id, lower(trim(model)) AS model,
  CASE WHEN lower(trim(model)) NOT IN ('cnn', 'lstm', 'logistic', 'linear_svm') OR model IS NULL THEN 'unknown_model'
       WHEN lower(trim(model)) IN ('cnn', 'lstm') AND (seq_len IS NULL OR embed_dim IS NULL OR batch_size IS NULL OR max_epochs IS NULL OR patience IS NULL) THEN 'missing_setting'
       WHEN lower(trim(model)) = 'cnn' AND seq_len < 5 THEN 'short_sequence' END AS problem
FROM runs
