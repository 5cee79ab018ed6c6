-- The data lines of the small CSV files, with their file's header.
SELECT file_id, folder, header, line_text FROM (
    SELECT file_id, folder, string_split(regexp_extract(file_text, '^[^\r\n]*'), ',') AS header,
           unnest(regexp_split_to_array(file_text, '\r?\n')[2:]) AS line_text
    FROM export_files WHERE folder IN ('tidy', 'drift')
) WHERE {{stripped line_text}} <> ''
