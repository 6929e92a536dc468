-- Shared: the first value of every name in every description file.
WITH described_lines AS (
    SELECT file_path, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_path, string_split(file_text, chr(10)) AS lines FROM run_files)
    WHERE file_path LIKE '%/meta.yaml'
)
SELECT file_path, split_part(line_text, ':', 1) AS setting,
       trim(line_text[strpos(line_text, ':') + 1:], ' ' || chr(13)) AS written,
       nullif(CASE WHEN written LIKE '''%''' THEN replace(written[2:-2], '''''', '''')
                   ELSE nullif(written, 'null') END, '') AS content
FROM described_lines WHERE contains(line_text, ':')
QUALIFY row_number() OVER (PARTITION BY file_path, setting ORDER BY line_no) = 1
