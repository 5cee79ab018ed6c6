WITH retained AS (
    SELECT load_version AS version FROM load_audit
    QUALIFY load_ts >= max(load_ts) OVER () - INTERVAL 168 HOUR
         OR load_version = max(load_version) OVER ()
), stored AS (
    SELECT load_version, count(*) AS size FROM customer_loads GROUP BY load_version
), judged AS (
    SELECT load_version,
           CASE WHEN load_version IN (
                    SELECT load_version FROM {{snapshot_spans}} JOIN retained USING (version))
                THEN 'kept'
                WHEN load_mode IS NOT NULL THEN 'expired'
                WHEN load_version > ALL (SELECT load_version FROM load_audit) THEN 'pending'
                ELSE 'abandoned' END AS status,
           coalesce(size, 0) AS rows_before
    FROM load_audit FULL JOIN stored USING (load_version)
)
SELECT *, CASE WHEN status IN ('kept', 'pending') THEN rows_before ELSE 0 END AS rows_after
FROM judged
