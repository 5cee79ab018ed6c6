SELECT count(*) AS rows_written, count(*) AS row_count FROM bulk_feed
