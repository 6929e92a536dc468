WITH gaps AS (
    SELECT run_id, step, (min(ts_ms) - lag(min(ts_ms)) OVER (PARTITION BY run_id ORDER BY step)) / 1000 AS gap_s
    FROM run_metrics WHERE metric = 'val_loss' GROUP BY run_id, step
)
SELECT run_id, epoch_ms(start_ms) AS started_at, epoch_ms(end_ms) AS ended_at,
       CASE WHEN end_ms >= start_ms THEN (end_ms - start_ms) / 1000 END AS duration_s,
       count(step) AS n_epochs, avg(gap_s) AS mean_epoch_s, max(gap_s) AS max_epoch_s
FROM runs LEFT JOIN gaps USING (run_id)
GROUP BY run_id, start_ms, end_ms
