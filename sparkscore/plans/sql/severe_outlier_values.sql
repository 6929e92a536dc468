SELECT row_id, feature, x AS feature_value, p99
FROM ${applicant_values} JOIN ${outlier_limits} USING (feature)
WHERE dataset = 'train' AND x > 5 * p99
