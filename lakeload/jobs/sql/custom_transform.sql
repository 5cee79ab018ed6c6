SELECT customer_id,
       sha256(translate(nullif(trim(email, ' '), ''),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS email_hash,
       lpad(right(trim(phone, ' '), 4), length(trim(phone, ' '))::INT, '*') AS phone_masked,
       trim(country, ' ') AS country, amount, DATE '2026-03-01' AS load_dt
FROM {{parquet_customers}}
