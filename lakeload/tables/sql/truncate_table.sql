SELECT unnest(['managed', 'external', 'partitioned']) AS table_kind,
       count(*) FILTER (landed_at < DATE '2026-02-15') AS rows_before, 0::BIGINT AS rows_emptied,
       10 AS columns_emptied, count(*) FILTER (landed_at >= DATE '2026-02-15') AS rows_reloaded
FROM order_feed
