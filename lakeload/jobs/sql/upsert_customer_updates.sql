WITH deciding AS {{deciding_changes}}
SELECT * EXCLUDE (change_id, change_type, changed_at, landed_at), change_id
FROM deciding WHERE change_type <> 'delete'
UNION ALL
SELECT * EXCLUDE (tags, loyalty, load_dt), NULL
FROM {{parquet_customers}} ANTI JOIN deciding USING (customer_id)
