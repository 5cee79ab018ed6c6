WITH records AS (
    SELECT file_id,
           unnest(regexp_extract_all(file_text, '(?s)(?:"(?:[^"\\]|\\.)*"|[^\n])+')[2:])
               AS line_text
    FROM export_files WHERE folder = 'multiline'
), split AS (
    SELECT file_id, {{csv_fields ,}} AS fields FROM records WHERE {{stripped line_text}} <> ''
), named AS {{named_fields split}}
SELECT file_id, * EXCLUDE (file_id) FROM {{typed_customers named}}
