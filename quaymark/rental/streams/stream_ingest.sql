-- Every delivered row.
SELECT * FROM inventory_feed
