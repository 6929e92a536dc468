-- Shared: the first position of every name in every extract's header.
SELECT file_name, dataset, column_name, min(column_no) AS column_no, any_value(width) AS width
FROM (
    SELECT file_name, dataset, len(names) AS width,
           trim(unnest(names), ' ' || chr(13)) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (SELECT *, string_split(line_text, ',') AS names FROM applicant_lines WHERE line_no = 1)
)
GROUP BY file_name, dataset, column_name
