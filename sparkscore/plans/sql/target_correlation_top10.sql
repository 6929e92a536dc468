SELECT method,
       row_number() OVER (
           PARTITION BY method ORDER BY round(abs(corr_with_target), 12) DESC NULLS LAST, row_col
       )::INT AS place,
       row_col AS feature, corr_with_target
FROM ${correlations} UNPIVOT INCLUDE NULLS (corr_with_target FOR method IN (pearson, spearman))
WHERE col_col = 'target' AND row_col <> 'target'
QUALIFY place <= 10
