SELECT 'customer_' || source_system AS table_name, source_system = 'csv' AS in_warehouse,
       2 * row_count AS rows_at_location, 2 * row_count AS row_count,
       CAST(2 * total_amount AS DECIMAL(28, 2)) AS total_amount,
       2 * least(row_count, 1) AS load_days
FROM {{feed_totals}}
