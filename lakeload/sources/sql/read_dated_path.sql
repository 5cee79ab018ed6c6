SELECT * FROM order_feed WHERE CAST(landed_at AS DATE) = DATE '2026-02-09'
