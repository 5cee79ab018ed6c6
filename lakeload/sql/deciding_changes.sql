-- The latest change of each customer.
FROM customer_updates
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC, landed_at DESC) = 1
