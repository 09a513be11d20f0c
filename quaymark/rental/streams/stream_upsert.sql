-- Each changed key's winning change, and all untouched landed rows.
WITH winners AS (
    SELECT * FROM inventory_feed
    WHERE inventory_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id ORDER BY last_update DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT * FROM raw_inventory ANTI JOIN winners USING (inventory_id)
UNION ALL
SELECT * EXCLUDE (change_id, extracted_at, change_type)
FROM winners
WHERE change_type IS DISTINCT FROM 'delete'
