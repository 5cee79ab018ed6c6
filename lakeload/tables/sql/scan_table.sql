SELECT * FROM customer_updates
