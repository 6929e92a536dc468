SELECT file_path, split_part(file_path, '/', 2) AS run_id, rtrim(split_part(file_path, '/', 3), 's') AS kind,
       regexp_extract(file_path, '(?s)^[^/]*/[^/]*/(?:params|tags)/(.+)$', 1) AS entry_name, file_text AS entry_value
FROM run_files WHERE entry_name <> ''
