-- The source rows above the greatest landed key, or all of them if nothing has landed.
SELECT * FROM inventory
WHERE coalesce(inventory_id > (SELECT max(inventory_id) FROM raw_inventory),
    inventory_id IS NOT NULL)
   OR NOT EXISTS (SELECT 1 FROM raw_inventory)
