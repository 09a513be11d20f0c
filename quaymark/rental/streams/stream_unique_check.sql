-- Repeated barcodes.
SELECT barcode, count(*) AS row_count, min(inventory_id) AS min_inventory_id,
    max(inventory_id) AS max_inventory_id, max(last_update) AS latest_update
FROM inventory
GROUP BY barcode
HAVING count(barcode) > 1
