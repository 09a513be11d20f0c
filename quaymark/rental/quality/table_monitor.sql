-- Each keyed table's size and number of repeated keys.
WITH figures(table_name, rows_checked, repeats) AS (
    SELECT 'actor', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM actor GROUP BY actor_id HAVING count(*) > 1))
    FROM actor
    UNION ALL
    SELECT 'category', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM category GROUP BY category_id HAVING count(*) > 1))
    FROM category
    UNION ALL
    SELECT 'film', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM film GROUP BY film_id HAVING count(*) > 1))
    FROM film
    UNION ALL
    SELECT 'film_language', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM film_language GROUP BY language_id
             HAVING count(*) > 1))
    FROM film_language
    UNION ALL
    SELECT 'inventory', count(*),
        (SELECT count(*) FROM (SELECT 1 FROM inventory GROUP BY inventory_id HAVING count(*) > 1))
    FROM inventory
)
SELECT table_name, 'row_count' AS check_name, 'info' AS severity, rows_checked, 0 AS failures,
    'pass' AS status
FROM figures
UNION ALL
SELECT table_name, 'uniqueness', 'warn', rows_checked, repeats,
    CASE WHEN repeats = 0 THEN 'pass' ELSE 'warn' END
FROM figures
