SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, load_dt, count(*) AS row_count,
       {{total_amount}} AS total_amount
FROM {{typed_orders}} GROUP BY ALL
