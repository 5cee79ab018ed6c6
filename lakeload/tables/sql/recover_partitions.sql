SELECT load_dt, CASE WHEN load_dt < DATE '2026-02-15' THEN 1 ELSE 2 END AS found_in_round,
       count(*) AS row_count, {{total_amount}} AS total_amount
FROM customer_loads GROUP BY load_dt
