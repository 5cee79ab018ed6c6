SELECT * REPLACE (trim(name, ' ') AS name, trim(description, ' ') AS description),
       DATE '2026-03-01' AS load_dt
FROM order_feed
