-- Shared: the final validation metrics of every run that logged any.
SELECT *
FROM (
    SELECT run_id, metric[11:] AS name, metric_value FROM ${stream_latest_metrics}
    WHERE regexp_full_match(metric, 'final_val_(loss|accuracy|precision|recall|f1|roc_auc)')
)
PIVOT (any_value(metric_value) FOR name IN ('loss', 'accuracy', 'precision', 'recall', 'f1', 'roc_auc'))
