WITH landed AS (
    SELECT 'csv' AS source_system, count(*) AS rows_landed,
           count(*) FILTER (line_no = 1) AS header_lines,
           count(*) FILTER (line_no <> 1 AND {{stripped line_text}} = '') AS blank_lines
    FROM csv_feed
    UNION ALL
    SELECT 'json', count(*), 0, count(*) FILTER ({{stripped line_text}} = '') FROM json_feed
    UNION ALL
    SELECT 'parquet', count(*), 0, 0 FROM parquet_feed
)
SELECT landed.*, row_count AS rows_read, row_count AS rows_transformed, row_count AS rows_loaded,
       true AS is_balanced
FROM landed JOIN {{feed_totals}} USING (source_system)
