WITH changes AS (
    SELECT *, CASE WHEN change_type <> 'delete' THEN to_json((
        customer_name, email, phone, address, city, state, zip_code, country, registration_date,
        is_active, amount::VARCHAR))::VARCHAR END AS content
    FROM customer_updates WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY landed_at) = 1
), effective AS (
    FROM changes
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id)
)
SELECT * EXCLUDE (change_type, changed_at, landed_at, content), changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM effective QUALIFY content IS NOT NULL
