WITH known AS (SELECT DISTINCT run_id, metric, ts_ms, metric_value, step FROM run_metrics),
added AS (SELECT run_id, metric, ts_ms, metric_value, step FROM ${parse_metric_files} EXCEPT SELECT * FROM known)
SELECT run_id, metric, count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_added,
       max(step) AS last_step, last(metric_value ORDER BY step, ts_ms, metric_value) AS "last_value"
FROM (SELECT *, false AS is_new FROM known UNION ALL SELECT *, true FROM added)
GROUP BY run_id, metric
