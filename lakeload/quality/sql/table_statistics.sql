WITH profiles AS (
    SELECT struct_pack(
        row_count := count(*), null_count := count(*) - count(COLUMNS(*)),
        distinct_count := count(DISTINCT COLUMNS(*)),
        min_value := min(COLUMNS(*))::VARCHAR, max_value := max(COLUMNS(*))::VARCHAR) AS "\0"
    FROM (SELECT * EXCLUDE (delivered_on) FROM {{typed_customers bulk_feed}})
)
SELECT column_name, unnest(profile)
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)
