SELECT CAST(landed_at AS DATE) AS load_dt, count(*) AS row_count,
       count(*) FILTER (order_date IS NOT NULL AND {{typed_date order_date}} IS NULL
                        OR amount IS NOT NULL AND {{typed_amount amount}} IS NULL) AS bad_rows,
       CASE WHEN bad_rows * 10 > row_count THEN 'held' ELSE 'published' END AS status,
       CASE WHEN status = 'held' THEN 0 ELSE row_count END AS rows_published
FROM order_feed GROUP BY load_dt
