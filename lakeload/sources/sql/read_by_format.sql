WITH records AS (
    SELECT source_system AS feed, customer_id, email FROM {{feed_customers}}
    UNION ALL
    SELECT 'columnar', customer_id, email FROM order_feed
)
SELECT requested_format, used_format, count(feed) AS row_count,
       count(DISTINCT customer_id) AS distinct_ids, count(email) AS filled_emails
FROM (VALUES ('CSV', 'csv'), ('Json', 'json'), ('parquet', 'parquet'), ('columnar', 'parquet'))
    AS requests (requested_format, used_format)
LEFT JOIN records ON feed = lower(requested_format)
GROUP BY ALL
