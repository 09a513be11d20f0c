-- Each increment's failures, and whether they let it land.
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
figures(table_name, staged_rows, landed_rows, warn_failures, error_failures) AS (
    SELECT 'actor', (SELECT count(*) FROM new_actor), (SELECT count(*) FROM raw_actor),
        (SELECT count(*) FROM (SELECT 1 FROM new_actor GROUP BY actor_id HAVING count(*) > 1)),
        (SELECT count(*) FROM new_actor WHERE first_name IS NULL AND last_name IS NULL)
    UNION ALL
    SELECT 'film', (SELECT count(*) FROM new_film), (SELECT count(*) FROM raw_film),
        (SELECT count(*) FROM (SELECT 1 FROM new_film GROUP BY film_id HAVING count(*) > 1)),
        (SELECT count(*) FROM new_film WHERE (release_year BETWEEN 1901 AND 2024) IS NOT TRUE)
    UNION ALL
    SELECT 'inventory', (SELECT count(*) FROM new_inventory), (SELECT count(*) FROM raw_inventory),
        (SELECT count(*) FROM (SELECT 1 FROM new_inventory GROUP BY inventory_id
             HAVING count(*) > 1)),
        0
)
SELECT table_name, staged_rows, warn_failures, error_failures,
    CASE WHEN error_failures > 0 THEN 'fail' WHEN warn_failures > 0 THEN 'warn' ELSE 'pass' END
        AS status,
    error_failures = 0 AS published,
    landed_rows + CASE WHEN published THEN staged_rows ELSE 0 END AS rows_after
FROM figures
