-- Each landing table's greatest key and size.
SELECT 'raw_actor' AS table_name, max(actor_id) AS mark, count(*) AS landed_rows FROM raw_actor
UNION ALL
SELECT 'raw_film', max(film_id), count(*) FROM raw_film
UNION ALL
SELECT 'raw_inventory', max(inventory_id), count(*) FROM raw_inventory
