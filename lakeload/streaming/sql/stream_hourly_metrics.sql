SELECT date_trunc('hour', updated_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (landed_at > updated_at + INTERVAL 3600 SECOND) AS late_rows,
       count(amount) - count({{typed_amount amount}}) AS bad_amounts,
       CAST(sum({{typed_amount amount}}) AS DECIMAL(28, 2)) AS total_amount
FROM order_feed WHERE updated_at IS NOT NULL GROUP BY hour_start
