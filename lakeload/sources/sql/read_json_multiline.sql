WITH documents AS (
    SELECT file_id,
           CASE WHEN NOT json_valid(file_text) THEN [NULL]
                WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]')
                ELSE [json(file_text)] END AS items
    FROM export_files WHERE folder = 'pretty_json' AND {{stripped file_text}} <> ''
), objects AS (
    SELECT file_id,
           unnest(CASE WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT'))
                            = len(items) THEN items ELSE [NULL] END) AS object
    FROM documents
), split AS (
    SELECT file_id, json_extract_string(object, {{customer_columns}}) AS fields,
           object IS NULL AS is_broken
    FROM objects
), named AS {{named_fields split}}
SELECT file_id, * EXCLUDE (file_id) FROM {{typed_customers named}}
