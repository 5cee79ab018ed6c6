SELECT * REPLACE (trim(email, ' ') AS email), DATE '2026-03-01' AS load_dt FROM {{feed_customers}}
