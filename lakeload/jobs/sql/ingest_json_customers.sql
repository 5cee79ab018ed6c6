WITH raw AS {{json_records}}
SELECT * EXCLUDE (file_id, line_no, landed_at, line_text, is_malformed)
         REPLACE (trim(email, ' ') AS email),
       CASE WHEN is_malformed THEN line_text END AS corrupt_record, DATE '2026-03-01' AS load_dt
FROM {{typed_customers raw}}
