SELECT * EXCLUDE (load_version) FROM customer_loads
