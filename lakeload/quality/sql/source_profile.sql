WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM parquet_feed) ON COLUMNS(*)
    INTO NAME column_name VALUE filled_count
), described AS (
    SELECT CAST(row_number() OVER () AS INT) AS column_no, column_name,
           CASE column_name WHEN 'tags' THEN 'array<string>'
                WHEN 'loyalty' THEN 'struct<tier:string,points:bigint>'
                ELSE replace(lower(column_type), 'varchar', 'string') END AS data_type
    FROM (DESCRIBE parquet_feed)
)
SELECT described.*, (SELECT count(*) FROM parquet_feed) AS row_count, filled_count
FROM described JOIN filled USING (column_name)
