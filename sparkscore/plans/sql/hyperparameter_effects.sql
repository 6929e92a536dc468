SELECT param, param_value, count(*) AS n_runs, avg(roc_auc) AS mean_auc, max(roc_auc) AS max_auc,
       first(run_id ORDER BY roc_auc DESC, run_id) AS best_run_id
FROM runs JOIN ${final_metrics} USING (run_id) JOIN run_params USING (run_id)
WHERE lifecycle_stage = 'active' AND status = 3 AND isfinite(roc_auc)
  AND param IN ('hidden_layers', 'activation', 'dropout', 'batch_norm', 'optimizer',
                'learning_rate', 'weight_decay', 'batch_size')
GROUP BY param, param_value
