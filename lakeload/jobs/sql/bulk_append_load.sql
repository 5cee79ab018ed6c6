WITH customers AS (
    SELECT *, min(delivered_on) OVER (PARTITION BY customer_id) AS first_seen
    FROM {{typed_customers bulk_feed}}
)
SELECT delivered_on AS load_dt, count(*) AS rows_appended,
       CAST(sum(count(*)) OVER (ORDER BY delivered_on) AS BIGINT) AS rows_after,
       count(DISTINCT customer_id) FILTER (first_seen = delivered_on) AS new_customers,
       {{total_amount}} AS total_amount
FROM customers GROUP BY delivered_on
