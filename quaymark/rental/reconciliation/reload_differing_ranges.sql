-- After the reload, the landing table equals the source up to the old mark.
SELECT * FROM inventory
WHERE inventory_id IS NULL OR inventory_id <= (SELECT max(inventory_id) FROM raw_inventory)
