-- Shared: the confusion counts of every run and split with each distinct score as the threshold.
SELECT *, n_pos - tp AS fn, n_neg - fp AS tn
FROM (
    SELECT *, sum(pos) OVER flagged::BIGINT AS tp, sum(neg) OVER flagged::BIGINT AS fp,
           sum(pos) OVER everyone::BIGINT AS n_pos, sum(neg) OVER everyone::BIGINT AS n_neg
    FROM (
        SELECT run_id, split, y_prob AS threshold, sum(y_true) AS pos, sum(1 - y_true) AS neg
        FROM ${labelled_scores} GROUP BY run_id, split, y_prob
    )
    WINDOW everyone AS (PARTITION BY run_id, split), flagged AS (PARTITION BY run_id, split ORDER BY threshold DESC)
)
