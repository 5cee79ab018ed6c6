WITH held AS (
    SELECT * EXCLUDE (load_version, load_dt)
    FROM {{snapshot_spans}} JOIN customer_loads USING (load_version)
), successors AS (
    SELECT load_version AS version, lead(load_version) OVER (ORDER BY load_version) AS next
    FROM load_audit
), held_before AS (
    SELECT held.* REPLACE (next AS version) FROM held JOIN successors USING (version)
), inserted AS (FROM held EXCEPT ALL FROM held_before),
deleted AS (FROM held_before EXCEPT ALL FROM held)
SELECT load_version,
       (SELECT count(*) FROM inserted WHERE version = load_version) AS rows_inserted,
       (SELECT count(*) FROM deleted WHERE version = load_version) AS rows_deleted,
       CASE WHEN load_version <= 14 THEN 1 ELSE 2 END AS synced_in_run,
       (SELECT count(*) FROM held WHERE version = load_version) AS copy_rows
FROM load_audit
