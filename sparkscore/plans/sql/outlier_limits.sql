-- Shared: the extreme percentiles of the raw columns that are checked for outliers.
SELECT feature, quantile_cont(x, 0.01) AS p1, quantile_cont(x, 0.99) AS p99, max(x) AS max_value,
       coalesce(max_value > 5 * p99, false) AS severe
FROM ${feature_rules} LEFT JOIN (SELECT * FROM ${applicant_values} WHERE dataset = 'train') USING (feature)
WHERE cap_mode = 'upper'
GROUP BY feature
