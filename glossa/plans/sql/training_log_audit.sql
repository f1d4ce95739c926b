WITH g AS (SELECT run_id, attempt, epoch, phase, batch_no, count(*) AS c FROM loss_log GROUP BY ALL),
a AS (SELECT run_id, attempt, epoch, sum(c) AS n_rows, sum(c - 1) AS n_repeats,
        CAST(count(CASE WHEN phase = 'train' THEN batch_no END) AS INTEGER) AS n_batches,
        CAST(max(CASE WHEN phase = 'train' THEN batch_no END) AS INTEGER) AS max_batch_no,
        bool_or(phase = 'dev') AS has_dev FROM g GROUP BY run_id, attempt, epoch)
SELECT *, has_dev AND coalesce(n_batches = max_batch_no + 1, false) AS complete FROM a
