WITH fitted AS (SELECT * FROM ${clean_values} WHERE split = 'train' AND x IS NOT NULL),
limits AS (
    SELECT feature, feature_no, is_logged,
           quantile_cont(x, 0.01) FILTER (is_clipped) AS p1, quantile_cont(x, 0.99) FILTER (is_clipped) AS p99
    FROM ${feature_rules} LEFT JOIN fitted USING (feature)
    GROUP BY feature, feature_no, is_logged
),
reshaped AS (
    SELECT *, CASE WHEN x < p1 THEN p1 WHEN x > p99 THEN p99 ELSE x END AS clipped,
           CASE WHEN is_logged THEN ln(1 + if(clipped < 0, 0, clipped)) ELSE clipped END AS y
    FROM limits LEFT JOIN fitted USING (feature)
)
SELECT feature, feature_no, p1, p99, is_logged,
       coalesce(avg(y), 0) AS mean, CASE WHEN min(y) < max(y) THEN stddev_pop(y) ELSE 1 END AS scale
FROM reshaped GROUP BY feature, feature_no, p1, p99, is_logged
