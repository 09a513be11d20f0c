-- All three tables under one label column.
SELECT 'source' AS origin, NULL::BIGINT AS change_id, inventory_id, store_id,
    copy_state, last_update
FROM inventory
UNION ALL
SELECT 'landed' AS origin, NULL, inventory_id, store_id, copy_state, last_update
FROM raw_inventory
UNION ALL
SELECT 'feed' AS origin, change_id, inventory_id, store_id, copy_state, last_update
FROM inventory_feed
