WITH early AS (
    SELECT count(*) AS table_rows, {{total_amount}} AS total_amount
    FROM {{typed_orders}} WHERE load_dt < DATE '2026-02-15'
)
SELECT 1 AS attempt, 'loaded' AS outcome, table_rows AS batch_rows, * FROM early
UNION ALL
SELECT 2, 'refused', (SELECT count(*) FROM order_feed) - table_rows, * FROM early
