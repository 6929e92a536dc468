SELECT row_col, col_col, n_pairs, pearson AS corr FROM ${correlations}
