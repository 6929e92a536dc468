SELECT row_col, col_col, n_pairs, spearman AS corr FROM ${correlations}
