SELECT 'external' AS scenario, 'dropped' AS outcome, false AS exists_after,
       count(*) AS rows_on_storage
FROM parquet_feed
UNION ALL
VALUES ('managed', 'dropped', false, 0), ('absent_tolerated', 'skipped', false, NULL),
       ('absent_strict', 'failed', false, NULL)
