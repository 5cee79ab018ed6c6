SELECT * EXCLUDE (load_version) FROM customer_loads WHERE load_dt = DATE '2026-02-21'
