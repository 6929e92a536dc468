SELECT feature, count(capped_x) AS n_values, count(*) - count(capped_x) AS n_null, coalesce(avg(capped_x), 0) AS mean,
       CASE WHEN min(capped_x) < max(capped_x) THEN stddev_pop(capped_x) ELSE 1 END AS scale
FROM ${clean_values} WHERE dataset = 'train' AND feature <> 'sex_num'
GROUP BY feature
