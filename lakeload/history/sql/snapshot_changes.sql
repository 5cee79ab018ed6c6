WITH earlier AS (SELECT * EXCLUDE (load_version, load_dt) FROM {{snapshot load_version <= 9}}),
later AS (SELECT * EXCLUDE (load_version, load_dt) FROM {{snapshot load_version <= 22}})
SELECT 'insert' AS change_type, * FROM (FROM later EXCEPT ALL FROM earlier)
UNION ALL
SELECT 'delete', * FROM (FROM earlier EXCEPT ALL FROM later)
