SELECT run_id, threshold, valid_f1,
       count(*) FILTER (y_prob >= threshold AND y_true = 1) AS tp,
       count(*) FILTER (y_prob >= threshold AND y_true = 0) AS fp,
       count(*) FILTER (y_true = 1) - tp AS fn,
       count(*) FILTER (y_true = 0) - fp AS tn,
       (tp + tn) / count(*) AS accuracy, ${PRECISION_RECALL_F1}
FROM ${labelled_scores} JOIN (SELECT run_id, threshold, f1 AS valid_f1 FROM ${best_f1_threshold}) USING (run_id)
WHERE split = 'test'
GROUP BY run_id, threshold, valid_f1
