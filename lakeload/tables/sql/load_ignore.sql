SELECT * FROM bulk_feed WHERE delivered_on < DATE '2026-02-15'
