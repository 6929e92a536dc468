-- Shared: every parameter's trimmed text, and the decimal number and the integer that it is, if any.
SELECT run_id, param, nullif(trim(param_value, ' '), '') AS content,
       CASE WHEN regexp_full_match(content, ${DECIMAL}) AND isfinite(try_cast(content AS DOUBLE))
            THEN try_cast(content AS DOUBLE) END AS as_decimal,
       CASE WHEN regexp_full_match(content, ${INTEGER}) THEN try_cast(content AS INT) END AS as_integer
FROM run_params
