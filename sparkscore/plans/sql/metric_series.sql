SELECT run_id, metric, row_number() OVER (PARTITION BY run_id, metric ORDER BY step, metric_value, ts_ms) AS point_no,
       step, metric_value, epoch_ms(ts_ms) AS logged_at
FROM run_metrics
