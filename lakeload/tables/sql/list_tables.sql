SELECT 'csv_feed' AS table_name, 4 AS column_count, count(*) AS row_count FROM csv_feed
UNION ALL SELECT 'json_feed', 4, count(*) FROM json_feed
UNION ALL SELECT 'parquet_feed', 15, count(*) FROM parquet_feed
UNION ALL SELECT 'bulk_feed', 13, count(*) FROM bulk_feed
UNION ALL SELECT 'export_files', 4, count(*) FROM export_files
UNION ALL SELECT 'order_feed', 9, count(*) FROM order_feed
UNION ALL SELECT 'customer_updates', 16, count(*) FROM customer_updates
UNION ALL SELECT 'customer_loads', 14, count(*) FROM customer_loads
UNION ALL SELECT 'load_audit', 3, count(*) FROM load_audit
