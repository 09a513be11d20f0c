-- Pauses of more than six hours between a store's polls, or after its last.
WITH polls AS (
    SELECT DISTINCT store_id, extracted_at FROM inventory_feed WHERE store_id IS NOT NULL
),
pauses AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY store_id ORDER BY extracted_at) AS next_poll
    FROM polls
)
SELECT store_id, extracted_at AS silent_from,
    coalesce(next_poll, (SELECT max(extracted_at) FROM inventory_feed)) AS silent_until,
    next_poll IS NULL AS is_open
FROM pauses
WHERE silent_until > silent_from + INTERVAL 6 HOURS
