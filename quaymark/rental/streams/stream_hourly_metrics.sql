-- Volume, delay and key range per hour of change time.
WITH delayed AS (
    SELECT *, greatest(epoch_us(extracted_at) - epoch_us(last_update), 0) // 1000000 AS delay
    FROM inventory_feed
    WHERE last_update IS NOT NULL
)
SELECT date_trunc('hour', last_update) AS hour_start, count(*) AS row_count,
    count(*) FILTER (change_type = 'delete') AS delete_rows,
    count(*) FILTER (delay > 3600) AS late_rows, max(delay) AS max_delay_seconds,
    min(inventory_id) AS min_key, max(inventory_id) AS max_key
FROM delayed
GROUP BY ALL
