-- The untyped records of the JSON feed.
WITH split AS (
    SELECT * EXCLUDE (object), json_extract_string(object, {{customer_columns}}) AS fields,
           object IS NULL AS is_malformed
    FROM {{json_objects}}
)
FROM {{named_fields split}}
