WITH RECURSIVE losses AS MATERIALIZED (
    SELECT run_id, step, metric_value AS loss, row_number() OVER (PARTITION BY run_id ORDER BY step) AS place
    FROM ${step_values} WHERE metric = 'val_loss'
),
walk(run_id, place, step, best_loss, misses, lr, reduced) AS (
    SELECT run_id, 0::BIGINT, NULL::INT, 'inf'::DOUBLE, 0, as_decimal, false
    FROM ${typed_params} WHERE param = 'learning_rate' AND as_decimal > 0
    UNION ALL
    SELECT run_id, place, step, if(improves, loss, best_loss), if(improves, 0, (misses + 1) % 3),
           if(halves, lr / 2, lr), halves
    FROM (
        SELECT l.*, best_loss, misses, lr, loss < best_loss * (1 - 1e-4) AS improves,
               NOT improves AND misses = 2 AND lr / 2 > 1e-8 AS halves
        FROM walk w JOIN losses l ON l.run_id = w.run_id AND l.place = w.place + 1
    )
)
SELECT run_id, step, lr, reduced FROM walk WHERE place > 0
