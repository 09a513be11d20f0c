-- Positions 201 to 300 of the pending inventory rows.
SELECT row_number() OVER (
    ORDER BY inventory_id NULLS FIRST, film_id NULLS FIRST, store_id NULLS FIRST,
        barcode NULLS FIRST, copy_state NULLS FIRST, price_paid NULLS FIRST,
        bought_on NULLS FIRST, last_update NULLS FIRST
) AS row_no, *
FROM inventory
WHERE inventory_id > (SELECT max(inventory_id) FROM raw_inventory)
   OR (SELECT max(inventory_id) FROM raw_inventory) IS NULL
QUALIFY row_no BETWEEN 201 AND 300
