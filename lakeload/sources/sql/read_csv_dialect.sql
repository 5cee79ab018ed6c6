WITH lines AS (
    SELECT file_id, unnest(regexp_split_to_array(file_text, '\r?\n')) AS line_text
    FROM export_files WHERE folder = 'semicolon'
), split AS (
    SELECT file_id, list_transform({{csv_fields ;}}, lambda text: nullif(text, 'NULL')) AS fields
    FROM lines WHERE {{stripped line_text}} <> ''
)
SELECT * EXCLUDE (file_id) REPLACE (TRY_CAST(amount AS DOUBLE) AS amount),
       records.amount IS NOT DISTINCT FROM 'n.a.' AS amount_is_nan
FROM {{named_fields split}} AS records
