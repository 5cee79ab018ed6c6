SELECT customer_id, count(*) AS order_count, {{total_amount}} AS total_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM {{winning_orders}} GROUP BY customer_id
