SELECT order_date, load_dt, CAST(load_dt - order_date AS INT) AS days_late, count(*) AS row_count,
       sum(count(*)) OVER (PARTITION BY order_date ORDER BY load_dt)::BIGINT AS rows_so_far,
       rows_so_far / sum(count(*)) OVER (PARTITION BY order_date) AS share_so_far
FROM {{typed_orders}} WHERE order_date IS NOT NULL GROUP BY order_date, load_dt
