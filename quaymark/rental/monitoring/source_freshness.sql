-- Each landing table's lag in time and in rows.
WITH new_actor AS (
    SELECT * FROM actor
    WHERE coalesce(actor_id > (SELECT max(actor_id) FROM raw_actor), actor_id IS NOT NULL)
),
new_film AS (
    SELECT * FROM film
    WHERE coalesce(film_id > (SELECT max(film_id) FROM raw_film), film_id IS NOT NULL)
),
new_inventory AS (
    SELECT * FROM inventory
    WHERE coalesce(inventory_id > (SELECT max(inventory_id) FROM raw_inventory),
        inventory_id IS NOT NULL)
),
figures(table_name, source_latest, target_latest, pending_rows) AS (
    SELECT 'actor', max(last_update), (SELECT max(last_update) FROM raw_actor),
        (SELECT count(*) FROM new_actor)
    FROM actor
    UNION ALL
    SELECT 'film', max(last_update), (SELECT max(last_update) FROM raw_film),
        (SELECT count(*) FROM new_film)
    FROM film
    UNION ALL
    SELECT 'inventory', max(last_update), (SELECT max(last_update) FROM raw_inventory),
        (SELECT count(*) FROM new_inventory)
    FROM inventory
)
SELECT table_name, source_latest, target_latest,
    CASE WHEN source_latest < target_latest THEN 0
        ELSE (epoch_us(source_latest) - epoch_us(target_latest)) // 1000000 END AS lag_seconds,
    pending_rows,
    CASE WHEN lag_seconds IS NULL THEN 'unknown' WHEN lag_seconds > 3600 THEN 'stale'
        ELSE 'fresh' END AS status
FROM figures
