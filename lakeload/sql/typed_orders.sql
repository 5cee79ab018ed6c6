-- The order feed with typed dates and amounts, and its load date.
SELECT * REPLACE ({{typed_date order_date}} AS order_date, {{typed_amount amount}} AS amount),
       CAST(landed_at AS DATE) AS load_dt
FROM order_feed
