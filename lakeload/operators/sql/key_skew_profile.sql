SELECT count(*) AS key_count, avg(size) AS mean_rows, stddev_samp(size) AS stddev_rows,
       min(size) AS min_rows, max(size) AS max_rows,
       first(customer_id ORDER BY size DESC, customer_id) AS top_customer_id,
       max(size) / sum(size) AS top_share
FROM (SELECT customer_id, count(*) AS size FROM order_feed GROUP BY customer_id)
