-- Runs of equal state per copy, with their periods.
WITH changes AS (
    SELECT DISTINCT *,
        CASE WHEN change_type = 'delete' THEN [] ELSE [store_id::VARCHAR, copy_state] END AS state
    FROM inventory_feed
    WHERE inventory_id IS NOT NULL AND last_update IS NOT NULL
),
starts AS (
    SELECT * FROM changes
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY inventory_id ORDER BY last_update, change_id)
),
runs AS (
    SELECT *,
        lead(last_update) OVER (PARTITION BY inventory_id ORDER BY last_update, change_id)
            AS valid_to
    FROM starts
)
SELECT inventory_id,
    row_number() OVER (PARTITION BY inventory_id ORDER BY last_update, change_id) AS version_no,
    store_id, copy_state, last_update AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM runs
WHERE len(state) > 0
