WITH raw AS {{text_records}}
SELECT * EXCLUDE (file_id, line_no, landed_at, line_text, is_malformed)
         REPLACE (trim(email, ' ') AS email),
       CAST(landed_at AS DATE) AS load_dt
FROM {{typed_customers raw}}
