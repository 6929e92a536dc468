SELECT experiment_id, e.experiment_name, artifact_location, count(run_id) AS n_runs
FROM experiments e LEFT JOIN ${active_runs} USING (experiment_id)
WHERE e.lifecycle_stage = 'active'
GROUP BY ALL
