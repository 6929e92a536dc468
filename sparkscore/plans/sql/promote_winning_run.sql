WITH thresholds AS (SELECT run_id, threshold FROM ${best_f1_threshold})
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS n_candidates,
       run_id, run_name, f1 AS final_val_f1, threshold
FROM ${active_runs} JOIN ${final_metrics} USING (run_id) JOIN thresholds USING (run_id)
WHERE status = 3 AND isfinite(f1)
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY f1 DESC, start_ms DESC, run_id) = 1
