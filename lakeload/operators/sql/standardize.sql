WITH trimmed AS (SELECT trim(COLUMNS(* EXCLUDE (delivered_on)), ' '), delivered_on FROM bulk_feed)
SELECT *, DATE '2026-03-01' AS ingested_on FROM {{typed_customers trimmed}}
