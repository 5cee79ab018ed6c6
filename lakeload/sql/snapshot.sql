-- The rows of the snapshot at the greatest committed version that meets a condition.
FROM customer_loads WHERE load_version IN (
    SELECT load_version FROM {{snapshot_spans}}
    WHERE version = (SELECT max(load_version) FROM load_audit WHERE $1))
