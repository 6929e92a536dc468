SELECT experiment_id, experiment_name, count(*) OVER (PARTITION BY experiment_id) AS n_tagged,
       run_id, run_name, start_ms, f1 AS final_val_f1, roc_auc AS final_val_roc_auc
FROM ${active_runs} LEFT JOIN ${final_metrics} USING (run_id)
WHERE stage = 'prod'
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_ms DESC, run_id) = 1
