WITH chosen AS (
    SELECT * FROM ${active_runs} WHERE run_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id, run_name ORDER BY start_ms DESC, run_id) = 1
)
SELECT run_id, if(metric LIKE '%loss', 'loss', 'auc') AS curve, step, experiment_name, run_name,
       any_value(metric_value) FILTER (metric LIKE 'train%') AS train_value,
       any_value(metric_value) FILTER (metric LIKE 'val%') AS val_value
FROM chosen JOIN ${step_values} USING (run_id)
WHERE metric IN ('train_loss', 'val_loss', 'train_roc_auc', 'val_roc_auc')
GROUP BY ALL
