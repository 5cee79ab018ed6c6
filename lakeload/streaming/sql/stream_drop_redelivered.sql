SELECT DISTINCT * EXCLUDE (landed_at) FROM order_feed
