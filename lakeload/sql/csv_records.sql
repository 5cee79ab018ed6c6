-- The untyped records of the CSV feed.
WITH split AS (
    SELECT *, {{csv_fields ,}} AS fields, len(fields) <> 12 AS is_malformed
    FROM csv_feed WHERE line_no <> 1 AND {{stripped line_text}} <> ''
)
FROM {{named_fields split}}
