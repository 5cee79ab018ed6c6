-- A relation with its list of fields spread over the customer columns.
SELECT fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS email, fields[4] AS phone,
       fields[5] AS address, fields[6] AS city, fields[7] AS state, fields[8] AS zip_code,
       fields[9] AS country, fields[10] AS registration_date, fields[11] AS is_active,
       fields[12] AS amount, * EXCLUDE (fields)
FROM $1
