-- Shared: every applicant's features before and after cleaning, one row each, with the applicant's split.
WITH capped AS (
    SELECT *, CASE WHEN cap_mode = 'upper' AND x > cap_limit OR cap_mode = 'lower' AND x < cap_limit
                   THEN cap_limit ELSE x END AS capped_x
    FROM ${applicant_values} JOIN ${feature_rules} USING (feature)
),
medians AS (
    SELECT feature, quantile_cont(capped_x, 0.5) AS train_median
    FROM capped WHERE dataset = 'train' AND is_filled GROUP BY feature
)
SELECT dataset, if(dataset = 'test', 'test', split) AS split, row_id, label AS target, feature,
       capped.x AS raw_x, capped_x, train_median, coalesce(capped_x, train_median) AS x
FROM capped LEFT JOIN medians USING (feature) LEFT JOIN ${stratified_split} USING (row_id)
