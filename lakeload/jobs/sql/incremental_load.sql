SELECT * FROM {{standard_orders}}
