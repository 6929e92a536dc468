-- Shared: the value that counts for each run, metric and step.
SELECT * FROM run_metrics
QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY ts_ms DESC, metric_value DESC) = 1
