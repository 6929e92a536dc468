WITH histories AS (
    SELECT file_path, split_part(file_path, '/', 2) AS run_id, string_split(file_text, chr(10)) AS lines,
           regexp_extract(file_path, '(?s)^[^/]*/[^/]*/metrics/(.+)$', 1) AS metric
    FROM run_files WHERE metric <> ''
),
split_lines AS (
    SELECT file_path, run_id, metric, generate_subscripts(lines, 1)::INT AS line_no,
           string_split(trim(unnest(lines), ' ' || chr(13)), ' ') AS f
    FROM histories
)
SELECT file_path, line_no, run_id, metric,
       try_cast(f[1] AS BIGINT) AS ts_ms, try_cast(f[2] AS DOUBLE) AS metric_value,
       try_cast(coalesce(f[3], '0') AS INT) AS step
FROM split_lines
WHERE len(f) IN (2, 3)
  AND regexp_full_match(f[1], ${INTEGER}) AND ts_ms IS NOT NULL
  AND (f[2] IN ('nan', 'inf', '-inf') OR regexp_full_match(f[2], ${DECIMAL}) AND isfinite(metric_value))
  AND regexp_full_match(coalesce(f[3], '0'), ${INTEGER}) AND step IS NOT NULL
