SELECT 'customer_delta' AS table_name, true AS table_exists, count(*) AS row_count,
       min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt
FROM customer_loads
UNION ALL
SELECT 'customer_parquet', true, count(*), min(DATE '2026-03-01'), max(DATE '2026-03-01')
FROM parquet_feed
UNION ALL
SELECT 'order_updates', true, count(*), min(landed_at)::DATE, max(landed_at)::DATE FROM order_feed
UNION ALL
VALUES ('customer_csv', true, 0, NULL, NULL), ('customer_json', false, NULL, NULL, NULL)
