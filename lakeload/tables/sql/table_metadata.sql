SELECT 'column' AS section, column_name AS entry_name,
       replace(lower(column_type), 'varchar', 'string') AS entry_value
FROM (DESCRIBE customer_loads) WHERE column_name <> 'load_version'
UNION ALL
VALUES ('partition', 'load_dt', 'date'), ('detail', 'type', 'external'),
       ('detail', 'format', 'parquet'), ('detail', 'comment', 'Customer loads'),
       ('property', 'feed', 'customers')
UNION ALL
SELECT 'statistic', 'rows', CAST(count(*) AS VARCHAR) FROM customer_loads
