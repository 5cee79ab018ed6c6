SELECT delivered_on, count(*) AS row_count FROM bulk_feed GROUP BY delivered_on
