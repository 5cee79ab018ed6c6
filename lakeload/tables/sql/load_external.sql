WITH orders AS (SELECT amount, load_dt < DATE '2026-02-15' AS is_early FROM {{typed_orders}})
SELECT 'append' AS write_mode, 'loaded' AS outcome, count(*) AS row_count,
       {{total_amount}} AS total_amount
FROM orders
UNION ALL SELECT 'overwrite', 'loaded', count(*), {{total_amount}} FROM orders WHERE NOT is_early
UNION ALL SELECT 'ignore', 'skipped', count(*), {{total_amount}} FROM orders WHERE is_early
UNION ALL SELECT 'error', 'refused', count(*), {{total_amount}} FROM orders WHERE is_early
