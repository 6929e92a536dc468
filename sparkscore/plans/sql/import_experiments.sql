WITH incoming AS (
    SELECT try_cast(split_part(file_path, '/', 1) AS BIGINT) AS experiment_id,
           name AS experiment_name, artifact_location, lifecycle_stage
    FROM (SELECT file_path, setting, content FROM ${described_settings})
    PIVOT (max(content) FOR setting IN ('name', 'artifact_location', 'lifecycle_stage'))
    WHERE regexp_full_match(file_path, ${INTEGER} || '/meta.yaml')
      AND experiment_id IS NOT NULL AND name IS NOT NULL AND lifecycle_stage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY file_path DESC) = 1
),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM experiments)
SELECT *, 'inserted' AS outcome FROM changed ANTI JOIN experiments USING (experiment_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN experiments USING (experiment_id)
UNION ALL SELECT *, 'unchanged' FROM experiments ANTI JOIN changed USING (experiment_id)
