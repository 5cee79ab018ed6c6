SELECT unnest(['parquet', 'orc']) AS storage_format, * REPLACE (DATE '2026-03-01' AS load_dt)
FROM {{parquet_customers}}
