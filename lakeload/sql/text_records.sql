-- The untyped records of the CSV and the JSON feed.
SELECT *, 'csv' AS source_system FROM {{csv_records}}
UNION ALL
SELECT *, 'json' FROM {{json_records}}
