-- The typed orders with the standard columns trimmed.
SELECT * REPLACE (
    trim(name, ' ') AS name, trim(description, ' ') AS description, trim(email, ' ') AS email
) FROM {{typed_orders}}
