-- The landed inventory and the source rows above its greatest key.
SELECT * FROM raw_inventory
UNION ALL
SELECT * FROM inventory
WHERE coalesce(inventory_id > (SELECT max(inventory_id) FROM raw_inventory),
    inventory_id IS NOT NULL)
   OR NOT EXISTS (SELECT 1 FROM raw_inventory)
