SELECT feature, feature_no, coalesce(avg(y), 0) AS mean,
       CASE WHEN min(y) < max(y) THEN stddev_pop(y) ELSE 1 END AS scale,
       if(count(y) > 0, 'fitted', 'identity') AS origin
FROM ${feature_rules}
LEFT JOIN (SELECT feature, coalesce(x, 0) AS y FROM ${clean_values} WHERE dataset = 'train') USING (feature)
GROUP BY feature, feature_no
