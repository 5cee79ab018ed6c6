-- The records, null ids and amount of each customer feed.
SELECT source_system, count(records.source_system) AS row_count,
       count(records.source_system) - count(customer_id) AS null_ids,
       {{total_amount}} AS total_amount
FROM (VALUES ('csv'), ('json'), ('parquet')) AS sources (source_system)
LEFT JOIN {{feed_customers}} AS records USING (source_system)
GROUP BY source_system
