WITH orders AS (
    SELECT order_id, customer_id, landed_at,
           (SELECT max(load_version) FROM load_audit WHERE load_ts <= landed_at) AS as_of_version
    FROM order_feed
), latest AS (
    SELECT version AS as_of_version, customer_id, load_version AS customer_version,
           amount AS balance, city
    FROM {{snapshot_spans}} JOIN customer_loads USING (load_version)
    QUALIFY row_number() OVER (
        PARTITION BY version, customer_id ORDER BY load_version DESC, amount DESC, city DESC) = 1
)
SELECT orders.*, customer_version, balance, city
FROM orders LEFT JOIN latest USING (as_of_version, customer_id)
