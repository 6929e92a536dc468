SELECT run_id, threshold_pct,
       count(*) FILTER (y_prob >= threshold_pct / 100 AND y_true = 1) AS tp,
       count(*) FILTER (y_prob >= threshold_pct / 100 AND y_true = 0) AS fp,
       count(*) FILTER (y_true = 1) - tp AS fn,
       count(*) FILTER (y_true = 0) - fp AS tn,
       (tp + fp) / count(*) AS risk_share, ${PRECISION_RECALL_F1}
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ${labelled_scores} WHERE split = 'valid')
GROUP BY run_id, threshold_pct
