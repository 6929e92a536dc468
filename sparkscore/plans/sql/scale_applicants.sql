WITH labelled AS (SELECT * FROM ${clean_values} WHERE dataset = 'train'),
scaler AS (
    SELECT feature, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) END AS scale
    FROM labelled WHERE split = 'train' GROUP BY feature
)
SELECT *
FROM (
    SELECT row_id, split, target, feature, (x - coalesce(mean, 0)) / coalesce(scale, 1) AS z
    FROM labelled LEFT JOIN scaler USING (feature)
)
PIVOT (max(z) FOR feature IN (${MEASURE_NAMES}, 'sex_num'))
