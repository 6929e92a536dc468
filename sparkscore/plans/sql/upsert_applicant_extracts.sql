WITH known AS (
    SELECT dataset, row_id, target, COLUMNS([${MEASURE_NAMES}])::DOUBLE
    FROM (SELECT 'train' AS dataset, * FROM applicants_train UNION ALL SELECT 'test', * FROM applicants_test)
),
latest AS (
    SELECT dataset, row_id, target, ${MEASURES}
    FROM ${ingest_applicant_csv} WHERE dataset IN ('train', 'test')
    QUALIFY row_number() OVER (PARTITION BY dataset, row_id ORDER BY file_name DESC, line_no DESC) = 1
),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM known)
SELECT *, 'inserted' AS outcome FROM changed ANTI JOIN known USING (dataset, row_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN known USING (dataset, row_id)
UNION ALL SELECT *, 'unchanged' FROM known ANTI JOIN changed USING (dataset, row_id)
