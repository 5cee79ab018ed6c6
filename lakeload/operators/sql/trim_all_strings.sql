SELECT customer_id, trim(customer_name, ' ') AS customer_name, trim(email, ' ') AS email,
       trim(phone, ' ') AS phone, trim(address, ' ') AS address, trim(city, ' ') AS city,
       trim(state, ' ') AS state, trim(zip_code, ' ') AS zip_code, trim(country, ' ') AS country,
       tags, loyalty
FROM parquet_feed
