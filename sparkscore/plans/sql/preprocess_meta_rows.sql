WITH listed AS (
    SELECT bundle, meta_json, unnest(names) AS feature, generate_subscripts(names, 1)::INT AS feature_no
    FROM (SELECT *, json_extract_string(meta_json, '$.features[*]') AS names FROM model_bundles)
)
SELECT bundle, feature_no, feature,
       json_extract_string(meta_json, '/winsor_caps/' || feature || '/p1')::DOUBLE AS p1,
       json_extract_string(meta_json, '/winsor_caps/' || feature || '/p99')::DOUBLE AS p99,
       list_contains(json_extract_string(meta_json, '$.log_cols[*]'), feature) AS is_logged,
       coalesce(json_extract_string(meta_json, '$.random_state')::INT, 42) AS random_state,
       coalesce(json_extract_string(meta_json, '$.test_size')::DOUBLE, 0.2) AS test_size
FROM listed
