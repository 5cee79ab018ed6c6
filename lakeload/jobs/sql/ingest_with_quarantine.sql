SELECT source_system, file_id, line_no,
       CASE WHEN is_malformed THEN 'malformed'
            WHEN {{typed_id customer_id}} IS NULL THEN 'bad_id'
            WHEN registration_date IS NOT NULL AND {{typed_date registration_date}} IS NULL
              OR is_active IS NOT NULL AND {{typed_flag is_active}} IS NULL
              OR amount IS NOT NULL AND {{typed_amount amount}} IS NULL THEN 'bad_value'
       END AS reason,
       line_text
FROM {{text_records}} WHERE reason IS NOT NULL
