SELECT dataset, feature, cap_mode, cap_limit,
       count(*) FILTER (raw_x <> capped_x) AS n_capped,
       count(row_id) - count(raw_x) AS n_null,
       max(max(train_median)) OVER (PARTITION BY feature) AS train_median,
       count(x) - count(raw_x) AS n_imputed
FROM (SELECT *, unnest(['train', 'test']) AS dataset FROM ${feature_rules} WHERE cap_mode IS NOT NULL)
LEFT JOIN ${clean_values} USING (dataset, feature)
GROUP BY dataset, feature, cap_mode, cap_limit
