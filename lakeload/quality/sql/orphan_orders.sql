SELECT customer_id, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM order_feed ANTI JOIN {{feed_customers}} USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
