SELECT * EXCLUDE (delivered_on),
       CASE WHEN delivered_on >= DATE '2026-02-15' THEN 'bulk' END AS source_system, delivered_on
FROM {{typed_customers bulk_feed}}
