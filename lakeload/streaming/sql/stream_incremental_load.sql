SELECT * EXCLUDE (load_dt),
       CASE WHEN load_dt < DATE '2026-02-15' THEN 1 ELSE 2 END AS loaded_in_run, load_dt
FROM {{standard_orders}}
