SELECT customer_id, city, CAST(registration_date AS VARCHAR) AS registration_date,
       CAST(is_active AS INT) AS is_active, amount, tags
FROM {{parquet_customers}}
