SELECT *, val_loss - train_loss AS loss_gap, train_roc_auc - val_roc_auc AS auc_gap
FROM (SELECT run_id, step, metric, metric_value FROM ${step_values} WHERE isfinite(metric_value))
PIVOT (max(metric_value) FOR metric IN ('train_loss', 'val_loss', 'train_roc_auc', 'val_roc_auc'))
WHERE val_loss IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_loss, step) = 1
