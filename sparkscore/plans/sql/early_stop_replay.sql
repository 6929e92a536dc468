WITH RECURSIVE losses AS MATERIALIZED (
    SELECT run_id, step, metric_value AS loss, row_number() OVER (PARTITION BY run_id ORDER BY step) AS place,
           count(*) OVER (PARTITION BY run_id) AS n_steps
    FROM ${step_values} WHERE metric = 'val_loss'
),
walk(run_id, patience, n_steps, place, step, best_loss, best_step, misses) AS (
    SELECT run_id, coalesce(as_integer, 15), n_steps, 0::BIGINT, NULL::INT, 'inf'::DOUBLE, NULL::INT, 0
    FROM losses
    LEFT JOIN (SELECT * FROM ${typed_params} WHERE param = 'early_stopping_patience' AND as_integer > 0) USING (run_id)
    WHERE place = 1
    UNION ALL
    SELECT w.run_id, patience, w.n_steps, l.place, l.step,
           if(loss < best_loss - 1e-4, loss, best_loss),
           if(loss < best_loss - 1e-4, l.step, best_step),
           if(loss < best_loss - 1e-4, 0, misses + 1)
    FROM walk w JOIN losses l ON l.run_id = w.run_id AND l.place = w.place + 1
    WHERE misses < patience
)
SELECT run_id, patience, best_step, if(best_step IS NULL, NULL, best_loss) AS best_loss,
       if(misses = patience, step, NULL) AS stop_step, n_steps, n_steps - place AS n_saved
FROM walk WHERE misses = patience OR place = n_steps
