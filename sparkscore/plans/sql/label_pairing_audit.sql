WITH paired AS (
    SELECT s.*, target, a.row_id IS NOT NULL AS is_known,
           coalesce(y_true IN (0, 1) AND target IN (0, 1), false) AS is_labelled,
           CASE WHEN y_prob BETWEEN 0 AND 1 AND NOT isnan(y_prob) THEN target END AS label
    FROM holdout_scores s
    LEFT JOIN (SELECT 'valid' AS split, * FROM applicants_train UNION ALL SELECT 'test', * FROM applicants_test) a
        ON a.split = s.split AND a.row_id = s.row_id
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, split, label IS NULL ORDER BY y_prob)
              + (count(*) OVER (PARTITION BY run_id, split, label IS NULL, y_prob) - 1) / 2 AS average_rank
    FROM paired
)
SELECT run_id, split,
       count(*) FILTER (NOT is_known) AS n_unknown,
       count(*) FILTER (is_known AND NOT is_labelled) AS n_unlabelled,
       count(*) FILTER (is_labelled AND y_true = target) AS n_same,
       count(*) FILTER (is_labelled AND y_true <> target) AS n_changed,
       (sum(average_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS current_roc_auc
FROM ranked GROUP BY run_id, split
