-- The stock summary of the landed rows and the increment together.
WITH counted AS (
    SELECT * FROM raw_inventory
    UNION ALL
    SELECT * FROM inventory
    WHERE coalesce(inventory_id > (SELECT max(inventory_id) FROM raw_inventory),
        inventory_id IS NOT NULL)
)
SELECT film_id, count(*) AS row_count, count(*) FILTER (copy_state = 'rented') AS rented_rows,
    max(inventory_id) AS max_inventory_id, max(last_update) AS latest_update
FROM counted
GROUP BY film_id
