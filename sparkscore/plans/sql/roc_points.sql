WITH kept AS (
    SELECT * FROM ${score_thresholds} WHERE split = 'valid'
    WINDOW falling AS (PARTITION BY run_id ORDER BY threshold DESC)
    QUALIFY lag(pos) OVER falling IS NULL OR lead(pos) OVER falling IS NULL
         OR pos <> lead(pos) OVER falling OR neg <> lead(neg) OVER falling
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS point_no, threshold,
       fp / nullif(n_neg, 0) AS fpr, tp / nullif(n_pos, 0) AS tpr
FROM kept
UNION ALL
SELECT DISTINCT run_id, 0, NULL, 0 / nullif(n_neg, 0), 0 / nullif(n_pos, 0) FROM kept
