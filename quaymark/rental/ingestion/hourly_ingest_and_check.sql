-- The graded checks of the three landing tables after their new rows are appended.
WITH actors AS (
    SELECT * FROM raw_actor
    UNION ALL
    SELECT * FROM actor
    WHERE coalesce(actor_id > (SELECT max(actor_id) FROM raw_actor), actor_id IS NOT NULL)
       OR NOT EXISTS (SELECT 1 FROM raw_actor)
),
films AS (
    SELECT * FROM raw_film
    UNION ALL
    SELECT * FROM film
    WHERE coalesce(film_id > (SELECT max(film_id) FROM raw_film), film_id IS NOT NULL)
       OR NOT EXISTS (SELECT 1 FROM raw_film)
),
lines(table_name, check_name, severity, rows_checked, failures) AS (
    SELECT 'raw_actor', 'row_count', 'info', (SELECT count(*) FROM actors),
        0
    UNION ALL
    SELECT 'raw_actor', 'uniqueness', 'warn', (SELECT count(*) FROM actors),
        (SELECT count(*) FROM (SELECT 1 FROM actors GROUP BY actor_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'raw_actor', 'integrity', 'error', (SELECT count(*) FROM actors),
        (SELECT count(actor_id) FROM actors ANTI JOIN film_actor USING (actor_id))
    UNION ALL
    SELECT 'raw_actor', 'characteristics', 'error', (SELECT count(*) FROM actors),
        (SELECT count(*) FROM actors WHERE first_name IS NULL AND last_name IS NULL)
    UNION ALL
    SELECT 'raw_category', 'row_count', 'info', (SELECT count(*) FROM category),
        0
    UNION ALL
    SELECT 'raw_category', 'uniqueness', 'warn', (SELECT count(*) FROM category),
        (SELECT count(*) FROM (SELECT 1 FROM category GROUP BY category_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'raw_category', 'consistency', 'error', (SELECT count(*) FROM category),
        (SELECT count(*) FROM (SELECT 1 FROM category GROUP BY category_id
             HAVING count(category_id) > 1))
    UNION ALL
    SELECT 'raw_category', 'characteristics', 'error', (SELECT count(*) FROM category),
        (SELECT count(*) FROM category WHERE name IS NULL)
    UNION ALL
    SELECT 'raw_film', 'row_count', 'info', (SELECT count(*) FROM films),
        0
    UNION ALL
    SELECT 'raw_film', 'uniqueness', 'warn', (SELECT count(*) FROM films),
        (SELECT count(*) FROM (SELECT 1 FROM films GROUP BY film_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'raw_film', 'integrity', 'error', (SELECT count(*) FROM films),
        (SELECT count(language_id) FROM films ANTI JOIN film_language USING (language_id))
    UNION ALL
    SELECT 'raw_film', 'characteristics', 'error', (SELECT count(*) FROM films),
        (SELECT count(*) FROM films WHERE (release_year BETWEEN 1901 AND 2024) IS NOT TRUE)
)
SELECT *,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM lines
