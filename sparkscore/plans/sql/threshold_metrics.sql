WITH judged AS (
    SELECT *, unnest(['default', 'operating']) AS setting, unnest([0.5e0, 0.7827e0]) AS threshold
    FROM ${labelled_scores}
)
SELECT run_id, split, setting, threshold,
       count(*) FILTER (y_prob >= threshold AND y_true = 1) AS tp,
       count(*) FILTER (y_prob >= threshold AND y_true = 0) AS fp,
       count(*) FILTER (y_prob < threshold AND y_true = 1) AS fn,
       count(*) FILTER (y_prob < threshold AND y_true = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, ${PRECISION_RECALL_F1}
FROM judged GROUP BY run_id, split, setting, threshold
