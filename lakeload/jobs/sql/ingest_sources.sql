SELECT source_system, 'customer_' || source_system AS table_name, 'loaded' AS status,
       row_count AS rows_read, row_count AS rows_loaded, null_ids, total_amount
FROM {{feed_totals}}
