WITH objects AS (SELECT object FROM {{json_objects}} WHERE object IS NOT NULL),
members AS (
    SELECT unnest(json_keys(object)) AS field_name, unnest(json_extract(object, '$.*')) AS value
    FROM objects
), kinds AS (
    SELECT field_name, value, nullif(json_type(value), 'NULL') AS kind FROM members
)
SELECT field_name, (SELECT count(*) FROM objects) AS record_count, count(kind) AS filled_count,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT'))
                 AND count(TRY_CAST(value AS BIGINT)) = count(kind) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS inferred_type
FROM kinds GROUP BY field_name
