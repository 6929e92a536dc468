-- Shared: both correlations of every ordered pair of raw training columns.
WITH present AS (SELECT * FROM ${applicant_values} WHERE dataset = 'train' AND x IS NOT NULL),
paired AS (
    SELECT a.feature AS row_col, b.feature AS col_col, a.x, b.x AS y FROM present a JOIN present b USING (row_id)
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY row_col, col_col ORDER BY x)
               + count(*) OVER (PARTITION BY row_col, col_col, x) / 2 AS rx,
           rank() OVER (PARTITION BY row_col, col_col ORDER BY y)
               + count(*) OVER (PARTITION BY row_col, col_col, y) / 2 AS ry
    FROM paired
),
cells AS (
    SELECT row_col, unnest(['target', ${MEASURE_NAMES}, 'sex_num']) AS col_col
    FROM unnest(['target', ${MEASURE_NAMES}, 'sex_num']) t(row_col)
)
SELECT row_col, col_col, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS spearman
FROM cells LEFT JOIN ranked USING (row_col, col_col)
GROUP BY row_col, col_col
