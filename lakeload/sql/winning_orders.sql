-- The current version of each order.
SELECT order_id, customer_id, order_date, amount, updated_at, landed_at,
       min(load_dt) OVER (PARTITION BY order_id) AS first_load_dt
FROM {{typed_orders}}
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, landed_at DESC, amount DESC, order_date DESC, customer_id DESC) = 1
