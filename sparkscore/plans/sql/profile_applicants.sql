SELECT dataset, feature AS column_name, count(row_id) AS n_rows, count(row_id) - count(x) AS n_null,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max_value
FROM (SELECT dataset, unnest(['target', ${MEASURE_NAMES}]) AS feature FROM unnest(['train', 'test']) t(dataset))
LEFT JOIN ${applicant_values} USING (dataset, feature)
GROUP BY dataset, feature
