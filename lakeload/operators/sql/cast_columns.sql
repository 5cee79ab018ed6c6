SELECT raw.customer_id AS raw_id, {{typed_id raw.customer_id}} AS customer_id,
       raw.registration_date AS raw_date, {{typed_date raw.registration_date}} AS registration_date,
       raw.is_active AS raw_flag, {{typed_flag raw.is_active}} AS is_active,
       raw.amount AS raw_amount, {{typed_amount raw.amount}} AS amount
FROM bulk_feed AS raw
