SELECT false AS before_load, true AS after_load, count(*) AS row_count FROM customer_updates
