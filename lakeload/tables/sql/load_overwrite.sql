SELECT * FROM {{typed_orders}} WHERE load_dt >= DATE '2026-02-15'
