WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, split ORDER BY y_prob)
              + (count(*) OVER (PARTITION BY run_id, split, y_prob) - 1) / 2 AS average_rank
    FROM ${labelled_scores}
)
SELECT run_id, split, count(*) FILTER (y_true = 1) AS n_pos, count(*) FILTER (y_true = 0) AS n_neg,
       (sum(average_rank * y_true) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS roc_auc
FROM ranked GROUP BY run_id, split
