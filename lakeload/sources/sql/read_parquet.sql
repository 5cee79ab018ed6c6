SELECT * FROM parquet_feed
