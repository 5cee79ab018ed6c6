-- The typed records of the three customer feeds.
WITH raw AS {{text_records}}
SELECT * EXCLUDE (file_id, line_no, landed_at, line_text, is_malformed) FROM {{typed_customers raw}}
UNION ALL
SELECT * EXCLUDE (tags, loyalty, load_dt), 'parquet' FROM {{parquet_customers}}
