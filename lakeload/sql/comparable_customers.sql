-- The feeds' records that have an id, with text trimmed and empty text as null.
SELECT customer_id,
       nullif(trim(COLUMNS('name|email|phone|address|city|state|zip_code|country'), ' '), ''),
       registration_date, is_active, amount, source_system
FROM {{feed_customers}} WHERE customer_id IS NOT NULL
