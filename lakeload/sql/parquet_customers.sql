-- The Parquet feed with typed amounts.
SELECT * REPLACE ({{typed_amount amount::VARCHAR}} AS amount) FROM parquet_feed
