WITH orders AS (
    SELECT CAST(landed_at AS DATE) AS load_dt, {{typed_amount amount}} AS amount,
           {{typed_date order_date}} AS first_reading,
           CASE WHEN load_dt = DATE '2026-02-17'
                     AND regexp_full_match(order_date, '\d\d/\d\d/\d{4}')
                THEN try_strptime(order_date, '%m/%d/%Y') END AS month_first
    FROM order_feed
)
SELECT load_dt, count(*) AS row_count, count(*) FILTER (first_reading IS NULL) AS null_dates_before,
       count(*) FILTER (first_reading IS NULL AND month_first IS NULL) AS null_dates_after,
       {{total_amount}} AS total_amount
FROM orders GROUP BY load_dt
