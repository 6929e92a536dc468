SELECT run_id, experiment_name,
       row_number() OVER (PARTITION BY experiment_id ORDER BY start_ms DESC, run_id)::INT AS place, run_name, start_ms
FROM ${active_runs}
QUALIFY place <= 30
