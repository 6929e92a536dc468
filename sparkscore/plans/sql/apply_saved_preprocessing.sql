WITH reshaped AS (
    SELECT *, CASE WHEN x < p1 THEN p1 WHEN x > p99 THEN p99 ELSE x END AS clipped,
           CASE WHEN is_logged THEN ln(1 + if(clipped < 0, 0, clipped)) ELSE clipped END AS y
    FROM ${clean_values} JOIN ${preprocess_meta_rows} USING (feature)
    WHERE bundle = 'prod'
),
scaler AS (
    SELECT feature, avg(y) AS mean, CASE WHEN min(y) < max(y) THEN stddev_pop(y) END AS scale
    FROM reshaped WHERE split = 'train' GROUP BY feature
)
SELECT *
FROM (
    SELECT split, row_id, target, feature, (y - coalesce(mean, 0)) / coalesce(scale, 1) AS z
    FROM reshaped LEFT JOIN scaler USING (feature)
)
PIVOT (max(z) FOR feature IN (${MEASURE_NAMES}, 'sex_num'))
