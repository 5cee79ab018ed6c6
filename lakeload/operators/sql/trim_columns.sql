SELECT CAST(customer_id AS VARCHAR) AS customer_id, trim(customer_name, ' ') AS customer_name,
       trim(email, ' ') AS email, address, city
FROM parquet_feed
