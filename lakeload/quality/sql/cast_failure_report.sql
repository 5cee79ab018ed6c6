WITH cells AS (
    SELECT 'bulk_feed' AS table_name,
           unnest(['customer_id', 'registration_date', 'is_active', 'amount']) AS column_name,
           unnest([customer_id, registration_date, is_active, amount]) AS text,
           unnest([{{typed_id customer_id}} IS NULL, {{typed_date registration_date}} IS NULL,
                   {{typed_flag is_active}} IS NULL, {{typed_amount amount}} IS NULL]) AS ends_null
    FROM bulk_feed
    UNION ALL
    SELECT 'order_feed', unnest(['order_date', 'amount']), unnest([order_date, amount]),
           unnest([{{typed_date order_date}} IS NULL, {{typed_amount amount}} IS NULL])
    FROM order_feed
), counted AS (
    SELECT *, ends_null AND text IS NOT NULL AS failed, count(*) AS size FROM cells GROUP BY ALL
), columns (table_name, column_name) AS (
    VALUES ('bulk_feed', 'customer_id'), ('bulk_feed', 'registration_date'),
           ('bulk_feed', 'is_active'), ('bulk_feed', 'amount'),
           ('order_feed', 'order_date'), ('order_feed', 'amount')
)
SELECT table_name, column_name, coalesce(sum(size), 0)::BIGINT AS row_count,
       coalesce(sum(size) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(size) FILTER (failed), 0)::BIGINT AS failed_count,
       first(text ORDER BY size DESC, text) FILTER (failed) AS top_failure,
       coalesce(max(size) FILTER (failed), 0) AS top_failure_count
FROM columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
