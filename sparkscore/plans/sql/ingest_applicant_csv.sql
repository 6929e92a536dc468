SELECT file_name, line_no, dataset, row_id, target::INT AS target, ${MEASURES}
FROM (
    SELECT file_name, line_no, dataset, column_name, x,
           max(CASE WHEN column_name = '' THEN field::BIGINT END) OVER (PARTITION BY file_name, line_no) AS row_id
    FROM ${extract_fields}
)
PIVOT (max(x) FOR column_name IN ('target', ${MEASURE_NAMES}))
