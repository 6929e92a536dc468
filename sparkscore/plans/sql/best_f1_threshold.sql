SELECT run_id, threshold, tp, fp, fn, tn, (tp + tn) / (n_pos + n_neg) AS accuracy, ${PRECISION_RECALL_F1}
FROM ${score_thresholds} WHERE split = 'valid'
QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY 2 * "precision" * recall / ("precision" + recall + 1e-9) DESC, threshold
) = 1
