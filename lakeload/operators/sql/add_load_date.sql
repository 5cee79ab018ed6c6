SELECT customer_id, customer_name, DATE '2026-03-01' AS load_dt FROM parquet_feed
