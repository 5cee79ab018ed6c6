SELECT * EXCLUDE (delivered_on) REPLACE (
           {{typed_id customer_id}} AS customer_id, trim(email, ' ') AS email,
           {{typed_flag is_active}} AS is_active, {{typed_amount amount}} AS amount),
       DATE '2026-03-01' AS load_dt
FROM bulk_feed
