WITH layouts AS (
    SELECT table_name, {{customer_columns}} || CASE table_name
        WHEN 'customer_consolidated' THEN ['source_system', 'load_dt'] ELSE ['load_dt'] END AS names
    FROM (VALUES ('customer_csv'), ('customer_json'), ('customer_parquet'), ('customer_delta'),
                 ('customer_consolidated')) AS declared (table_name)
)
SELECT table_name, column_name, CAST(column_no AS INT) AS column_no,
       CASE column_name WHEN 'customer_id' THEN 'bigint' WHEN 'registration_date' THEN 'date'
            WHEN 'load_dt' THEN 'date' WHEN 'is_active' THEN 'boolean'
            WHEN 'amount' THEN 'decimal(18,2)' ELSE 'string' END AS data_type,
       table_name = 'customer_consolidated' AND column_name = 'load_dt' AS is_partition,
       CASE table_name WHEN 'customer_parquet' THEN (SELECT count(*) FROM customer_loads) ELSE 0 END
           AS table_rows
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
      FROM layouts)
