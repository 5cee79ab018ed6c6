WITH RECURSIVE records AS (
    FROM (SELECT customer_id, email, phone FROM parquet_feed
          UNION
          SELECT {{typed_id customer_id}}, email, phone FROM bulk_feed)
    WHERE customer_id IS NOT NULL
), holders AS (
    SELECT customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM records WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '\D', '', 'g') AS digits
    FROM records WHERE length(digits) >= 7
), genuine AS (
    FROM holders QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), reached (customer_id, other_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM records
    UNION
    SELECT reached.customer_id, far.customer_id
    FROM reached
    JOIN genuine AS near ON near.customer_id = reached.other_id
    JOIN genuine AS far USING (contact)
)
SELECT customer_id, min(other_id) AS identity_id,
       count(*) OVER (PARTITION BY min(other_id)) AS identity_size
FROM reached GROUP BY customer_id
