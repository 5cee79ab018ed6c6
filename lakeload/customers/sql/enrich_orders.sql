WITH buyers AS (
    FROM parquet_feed
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_name DESC, city DESC, country DESC) = 1
)
SELECT order_id, orders.customer_id, landed_at, orders.amount, customer_name, city, country,
       buyers.customer_id IS NOT NULL AS customer_found
FROM {{typed_orders}} AS orders LEFT JOIN buyers USING (customer_id)
