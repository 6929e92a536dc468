SELECT run_id, split,
       CASE WHEN y_prob < 0.33e0 THEN 'low' WHEN y_prob < 0.66e0 THEN 'medium' ELSE 'high' END AS risk_band,
       count(*) AS n, avg(y_prob) AS mean_prob, count(*) FILTER (y_prob >= 0.7827e0) AS n_risk,
       count(*) FILTER (y_true IN (0, 1)) AS n_labelled, avg(y_true) FILTER (y_true IN (0, 1)) AS default_rate
FROM holdout_scores WHERE y_prob BETWEEN 0 AND 1 AND NOT isnan(y_prob)
GROUP BY run_id, split, risk_band
