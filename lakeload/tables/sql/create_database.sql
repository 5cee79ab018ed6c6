SELECT 'Customer warehouse' AS database_comment, true AS holds_table, count(*) AS row_count
FROM bulk_feed
