SELECT 'csv_feed' AS source_name, true AS is_present, count(*) AS row_count FROM csv_feed
UNION ALL SELECT 'json_feed', true, count(*) FROM json_feed
UNION ALL SELECT 'parquet_feed', true, count(*) FROM parquet_feed
UNION ALL SELECT 'bulk_feed', true, count(*) FROM bulk_feed
UNION ALL SELECT 'export_files', true, count(*) FROM export_files
UNION ALL SELECT 'order_feed', true, count(*) FROM order_feed
UNION ALL SELECT 'customer_updates', true, count(*) FROM customer_updates
UNION ALL SELECT 'customer_loads', true, count(*) FROM customer_loads
UNION ALL SELECT 'load_audit', true, count(*) FROM load_audit
UNION ALL SELECT 'returns_feed', false, 0
