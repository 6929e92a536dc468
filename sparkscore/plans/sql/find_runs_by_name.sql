SELECT run_id, experiment_id, experiment_name,
       row_number() OVER (PARTITION BY experiment_id ORDER BY start_ms DESC, run_id)::INT AS place, run_name
FROM ${active_runs} WHERE regexp_matches(run_name, 'phase2_', 'i')
QUALIFY place <= 50
