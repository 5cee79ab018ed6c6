WITH sizes AS (
    SELECT version AS load_version, count(*) AS held,
           count(*) FILTER (load_version = version) AS written
    FROM {{snapshot_spans}} JOIN customer_loads USING (load_version) GROUP BY version
)
SELECT load_audit.*, coalesce(written, 0) AS rows_written, coalesce(held, 0) AS snapshot_rows,
       CASE load_mode WHEN 'overwrite' THEN coalesce(lag(held) OVER (ORDER BY load_version), 0)
            ELSE 0 END AS rows_removed
FROM load_audit LEFT JOIN sizes USING (load_version)
