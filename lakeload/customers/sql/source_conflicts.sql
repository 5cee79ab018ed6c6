SELECT customer_id, count(*) FILTER (source_system = 'csv') AS csv_rows,
       count(*) FILTER (source_system = 'json') AS json_rows,
       count(*) FILTER (source_system = 'parquet') AS parquet_rows,
       list_where({{customer_columns}}[2:], list_transform(
           [count(DISTINCT customer_name), count(DISTINCT email), count(DISTINCT phone),
            count(DISTINCT address), count(DISTINCT city), count(DISTINCT state),
            count(DISTINCT zip_code), count(DISTINCT country), count(DISTINCT registration_date),
            count(DISTINCT is_active), count(DISTINCT amount)],
           lambda size: size > 1)) AS conflict_columns
FROM {{comparable_customers}} GROUP BY customer_id
