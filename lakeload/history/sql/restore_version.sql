SELECT * REPLACE (greatest((SELECT max(load_version) FROM customer_loads),
                           (SELECT max(load_version) FROM load_audit)) + 1 AS load_version)
FROM {{snapshot load_version <= 16}}
