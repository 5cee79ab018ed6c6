SELECT 'customer_versions' AS table_name, audit.load_version, load_ts, load_mode,
       audit.load_version IS NOT DISTINCT FROM max(audit.load_version) OVER () AS is_current,
       count(loads.load_version) AS row_count, count(DISTINCT customer_id) AS distinct_customers
FROM (SELECT 1)
LEFT JOIN load_audit AS audit ON true
LEFT JOIN {{snapshot_spans}} AS spans ON spans.version = audit.load_version
LEFT JOIN customer_loads AS loads ON loads.load_version = spans.load_version
GROUP BY audit.load_version, load_ts, load_mode
UNION ALL
SELECT 'customer_parquet', NULL, NULL, NULL, true, count(*), count(DISTINCT customer_id)
FROM parquet_feed
