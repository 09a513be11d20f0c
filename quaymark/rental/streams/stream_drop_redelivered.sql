-- Each change once.
SELECT DISTINCT * FROM inventory_feed
