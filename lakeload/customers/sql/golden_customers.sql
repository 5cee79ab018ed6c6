SELECT *, count(*) OVER (PARTITION BY customer_id) AS record_count
FROM {{comparable_customers}}
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY list_count([customer_name, email, phone, address, city, state, zip_code, country,
                         registration_date::VARCHAR, is_active::VARCHAR, amount::VARCHAR]) DESC,
             list_position(['parquet', 'json', 'csv'], source_system),
             customer_name DESC, email DESC, phone DESC, address DESC, city DESC, state DESC,
             zip_code DESC, country DESC, registration_date DESC, is_active DESC, amount DESC) = 1
