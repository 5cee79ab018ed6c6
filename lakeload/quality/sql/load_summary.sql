SELECT grouping(country) = 1 AS is_total, country, count(*) AS row_count,
       min(load_dt) AS first_load_dt, max(load_dt) AS last_load_dt,
       count(DISTINCT load_dt) AS load_days
FROM customer_loads GROUP BY ROLLUP (country)
