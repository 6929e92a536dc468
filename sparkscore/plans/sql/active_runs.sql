-- Shared: the active runs of active experiments, with the experiment's name.
SELECT runs.*, experiment_name
FROM runs JOIN experiments USING (experiment_id)
WHERE runs.lifecycle_stage = 'active' AND experiments.lifecycle_stage = 'active'
