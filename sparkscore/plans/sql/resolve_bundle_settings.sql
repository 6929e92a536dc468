WITH parsed AS (
    SELECT bundle, len(layers[1].weights[1])::INT AS input_width,
           ' ' || chr(9) || chr(10) || chr(13) AS white_space,
           nullif(trim(run_id_txt, white_space), '') AS run_id,
           trim(threshold_txt, white_space) AS threshold_text,
           CASE WHEN json_valid(columns_json) THEN columns_json END AS doc,
           coalesce(json_extract(doc, '$.features'), json_extract(doc, '$.columns'), json(doc)) AS listed,
           CASE WHEN list_distinct(json_type(listed, '$[*]')) = ['VARCHAR'] THEN json_extract_string(listed, '$[*]')
                ELSE [${MEASURE_NAMES}, 'sex_num'] END AS names
    FROM model_bundles
)
SELECT bundle, run_id,
       CASE WHEN regexp_full_match(threshold_text, ${DECIMAL}) AND isfinite(try_cast(threshold_text AS DOUBLE))
            THEN threshold_text::DOUBLE ELSE 0.5 END AS threshold,
       array_to_string(names, ',') AS features, len(names)::INT AS n_features,
       input_width, input_width = len(names) AS width_ok
FROM parsed
