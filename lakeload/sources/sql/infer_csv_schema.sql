WITH lines AS (
    SELECT 'feed' AS source_name, line_text FROM {{csv_records}}
    UNION ALL
    SELECT folder, line_text FROM {{export_lines}} WHERE folder = 'tidy'
), fields AS (
    SELECT source_name, unnest(range(1, 13)) AS column_no, unnest({{csv_fields ,}}[:12]) AS value
    FROM lines
), columns AS (
    SELECT source_name, unnest(range(1, 13))::INT AS column_no,
           unnest({{customer_columns}}) AS column_name
    FROM (VALUES ('feed'), ('tidy')) AS sources (source_name)
)
SELECT columns.*, count(fields.column_no) AS record_count, count(value) AS filled_count,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(value SIMILAR TO '[+-]?\d+')
                 AND count(TRY_CAST(value AS INT)) = count(value) THEN 'int'
            WHEN bool_and(value SIMILAR TO '[+-]?\d+')
                 AND count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(value SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
                 THEN 'double'
            WHEN bool_and(value SIMILAR TO '\d{4}-\d\d-\d\d')
                 AND count(TRY_CAST(value AS DATE)) = count(value) THEN 'date'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM columns LEFT JOIN fields USING (source_name, column_no)
GROUP BY ALL
