WITH reshaped AS (
    SELECT *, CASE WHEN x < p1 THEN p1 WHEN x > p99 THEN p99 ELSE x END AS clipped,
           CASE WHEN is_logged THEN ln(1 + if(clipped < 0, 0, clipped)) ELSE clipped END AS y
    FROM ${clean_values} JOIN ${fit_feature_params} USING (feature)
    WHERE dataset = 'train'
)
SELECT *
FROM (SELECT row_id, split, target, feature, (y - mean) / scale AS z FROM reshaped)
PIVOT (max(z) FOR feature IN (${MEASURE_NAMES}, 'sex_num'))
