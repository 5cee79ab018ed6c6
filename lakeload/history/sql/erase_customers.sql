WITH stored AS (
    SELECT 'customers' AS table_name, load_version::VARCHAR AS partition_value, customer_id, amount
    FROM customer_loads
    UNION ALL
    SELECT 'orders', load_dt::VARCHAR, customer_id, amount FROM {{typed_orders}}
), deleted AS (
    SELECT customer_id, true AS is_erased FROM {{deciding_changes}} WHERE change_type = 'delete'
)
SELECT table_name, partition_value, count(is_erased) AS rows_erased,
       count(*) - count(is_erased) AS rows_left,
       CAST(sum(amount) FILTER (is_erased IS NULL) AS DECIMAL(28, 2)) AS total_amount
FROM stored LEFT JOIN deleted USING (customer_id)
GROUP BY table_name, partition_value
