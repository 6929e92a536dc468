-- Shared: the held-out scores that have a label and are a probability.
SELECT * FROM holdout_scores WHERE y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1 AND NOT isnan(y_prob)
