WITH headers AS (
    SELECT file_id, {{customer_columns}} AS required,
           coalesce(string_split(nullif(regexp_extract(file_text, '^[^\r\n]*'), ''), ','), [])
               AS header
    FROM export_files WHERE folder = 'drift'
)
SELECT file_id,
       list_filter(required, lambda name: NOT list_contains(header, name)) AS missing_columns,
       list_filter(header, lambda name: NOT list_contains(required, name)) AS extra_columns,
       CASE WHEN len(missing_columns) > 0 THEN 'missing' WHEN len(header) > 12 THEN 'extra'
            WHEN header <> required THEN 'reordered' ELSE 'ok' END AS verdict
FROM headers
