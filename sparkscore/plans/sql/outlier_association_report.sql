SELECT row_col AS feature, p1, p99, max_value, severe, pearson, spearman
FROM ${correlations} LEFT JOIN ${outlier_limits} ON feature = row_col
WHERE col_col = 'target' AND row_col <> 'target'
