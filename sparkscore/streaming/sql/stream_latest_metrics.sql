SELECT run_id, metric, step, ts_ms, metric_value, count(*) OVER (PARTITION BY run_id, metric) AS n_points
FROM run_metrics
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY step DESC, ts_ms DESC, metric_value DESC) = 1
