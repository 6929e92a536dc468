-- Shared: the named, trimmed fields of the extracts' good lines.
WITH fields AS (
    SELECT file_name, line_no, l.dataset, column_name,
           trim(string_split(line_text, ',')[column_no], ' ' || chr(13)) AS field
    FROM applicant_lines l JOIN ${extract_columns} USING (file_name)
    WHERE line_no > 1 AND len(string_split(line_text, ',')) = width
),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(field, ${DECIMAL}) AND isfinite(try_cast(field AS DOUBLE))
                   THEN try_cast(field AS DOUBLE) END AS x
    FROM fields
)
SELECT * FROM typed
WINDOW own_line AS (PARTITION BY file_name, line_no)
QUALIFY bool_or(column_name = '') OVER own_line
    AND bool_or(column_name = 'target' OR dataset = 'test') OVER own_line
    AND bool_and(CASE
        WHEN column_name = '' THEN regexp_full_match(field, ${INTEGER}) AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN column_name = 'target' THEN coalesce(x IN (0, 1), dataset = 'test' AND field IN (${NULL_WORDS}))
        WHEN column_name IN (${MEASURE_NAMES}) THEN x IS NOT NULL OR field IN (${NULL_WORDS})
        ELSE true END) OVER own_line
