WITH lg AS (SELECT DISTINCT ON (run_id, attempt, epoch, phase, batch_no) * FROM loss_log),
dev AS (SELECT run_id, epoch, max(attempt) AS attempt FROM lg WHERE phase = 'dev' GROUP BY run_id, epoch),
ep AS (SELECT d.run_id, d.epoch, d.attempt,
         (SELECT count(*) FROM lg t WHERE t.run_id = d.run_id AND t.attempt = d.attempt AND t.epoch = d.epoch AND t.phase = 'train') AS n_batches,
         (SELECT avg(loss) FROM lg t WHERE t.run_id = d.run_id AND t.attempt = d.attempt AND t.epoch = d.epoch AND t.phase = 'train') AS train_loss,
         (SELECT min(loss) FROM lg t WHERE t.run_id = d.run_id AND t.attempt = d.attempt AND t.epoch = d.epoch AND t.phase = 'dev') AS dev_loss
       FROM dev d)
SELECT run_id, epoch, attempt, CAST(n_batches AS INTEGER) AS n_batches, train_loss FROM ep
