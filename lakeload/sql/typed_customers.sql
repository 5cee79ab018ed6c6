-- A relation with its id, date, flag and amount typed.
SELECT * REPLACE (
    {{typed_id customer_id}} AS customer_id,
    {{typed_date registration_date}} AS registration_date,
    {{typed_flag is_active}} AS is_active,
    {{typed_amount amount}} AS amount
) FROM $1
