WITH typed AS (
    SELECT file_path, split_part(file_path, '/', 2) AS run_id, run_name, lifecycle_stage,
           split_part(file_path, '/', 1) AS experiment,
           CASE WHEN regexp_full_match(experiment, ${INTEGER}) THEN try_cast(experiment AS BIGINT) END AS experiment_id,
           CASE WHEN regexp_full_match(start_time, ${INTEGER}) THEN try_cast(start_time AS BIGINT) END AS start_ms,
           CASE WHEN regexp_full_match(end_time, ${INTEGER}) THEN try_cast(end_time AS BIGINT) END AS end_ms,
           CASE WHEN regexp_full_match(status, ${INTEGER}) THEN try_cast(status AS INT) END AS status
    FROM (SELECT file_path, setting, content FROM ${described_settings} WHERE len(string_split(file_path, '/')) = 3)
    PIVOT (max(content) FOR setting IN ('run_name', 'start_time', 'end_time', 'status', 'lifecycle_stage'))
),
incoming AS (
    SELECT run_id, experiment_id, run_name, start_ms, end_ms, status, lifecycle_stage, tag.file_text AS stage
    FROM typed LEFT JOIN run_files tag ON tag.file_path = experiment || '/' || run_id || '/tags/stage'
    WHERE experiment_id IS NOT NULL AND start_ms IS NOT NULL AND status IS NOT NULL AND lifecycle_stage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY typed.file_path DESC) = 1
),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM runs)
SELECT *, 'inserted' AS outcome FROM changed ANTI JOIN runs USING (run_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN runs USING (run_id)
UNION ALL SELECT *, 'unchanged' FROM runs ANTI JOIN changed USING (run_id)
