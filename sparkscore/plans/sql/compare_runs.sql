SELECT run_id, experiment_id, run_name,
       row_number() OVER (PARTITION BY experiment_id ORDER BY if(isnan(f1), NULL, f1) DESC NULLS LAST, run_id) AS place,
       loss, accuracy, "precision", recall, f1, roc_auc
FROM runs JOIN ${final_metrics} USING (run_id)
WHERE lifecycle_stage = 'active'
