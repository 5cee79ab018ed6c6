SELECT * FROM {{winning_orders}}
