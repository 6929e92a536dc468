SELECT run_id, patience, best_step, best_loss, stop_step, stop_step IS NOT NULL AS should_stop FROM ${early_stop_replay}
