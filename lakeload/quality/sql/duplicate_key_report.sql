WITH trimmed AS (SELECT trim(COLUMNS(* EXCLUDE (delivered_on)), ' '), delivered_on FROM bulk_feed)
SELECT customer_id, count(*) AS row_count,
       count(DISTINCT (customer_name, email, phone, address, city, state, zip_code, country,
                       registration_date, is_active, amount)) AS version_count,
       count(DISTINCT delivered_on) AS delivery_count, min(delivered_on) AS first_delivered_on,
       max(delivered_on) AS last_delivered_on
FROM {{typed_customers trimmed}}
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
