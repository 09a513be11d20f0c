-- Every declared check of the source tables; incomplete ones have no count.
WITH lines(table_name, check_name, severity, rows_checked, failures) AS (
    SELECT 'actor', 'uniqueness', 'warn', (SELECT count(*) FROM actor),
        (SELECT count(*) FROM (SELECT 1 FROM actor GROUP BY actor_id HAVING count(*) > 1))
    UNION ALL
    SELECT 'actor', 'integrity', 'error', (SELECT count(*) FROM actor),
        (SELECT count(actor_id) FROM actor ANTI JOIN film_actor USING (actor_id))
    UNION ALL
    SELECT 'actor', 'characteristics', 'error', (SELECT count(*) FROM actor),
        (SELECT count(*) FROM actor WHERE first_name IS NULL AND last_name IS NULL)
    UNION ALL
    SELECT 'category', 'consistency', 'error', (SELECT count(*) FROM category),
        (SELECT count(*) FROM (SELECT 1 FROM category GROUP BY category_id
             HAVING count(category_id) > 1))
    UNION ALL
    SELECT 'category', 'characteristics', 'error', (SELECT count(*) FROM category),
        (SELECT count(*) FROM category WHERE name IS NULL)
    UNION ALL
    SELECT 'film', 'integrity', 'error', (SELECT count(*) FROM film),
        (SELECT count(language_id) FROM film ANTI JOIN film_language USING (language_id))
    UNION ALL
    SELECT 'film', 'characteristics', 'error', (SELECT count(*) FROM film),
        (SELECT count(*) FROM film WHERE (release_year BETWEEN 1901 AND 2024) IS NOT TRUE)
    UNION ALL
    SELECT 'film_actor', 'integrity', 'error', (SELECT count(*) FROM film_actor),
        (SELECT count(actor_id) FROM film_actor ANTI JOIN actor USING (actor_id))
    UNION ALL
    SELECT 'film_actor', 'characteristics', 'error', (SELECT count(*) FROM film_actor),
        (SELECT count(*) FROM film_actor WHERE actor_id IS NULL)
    UNION ALL
    SELECT 'film_category', 'characteristics', 'error', (SELECT count(*) FROM film_category),
        (SELECT count(*) FROM film_category WHERE category_id IS NULL)
    UNION ALL
    SELECT 'inventory', 'consistency', 'error', (SELECT count(*) FROM inventory),
        NULL
    UNION ALL
    SELECT 'inventory', 'characteristics', 'error', (SELECT count(*) FROM inventory),
        NULL
    UNION ALL
    SELECT 'film_language', 'uniqueness', 'warn', (SELECT count(*) FROM film_language),
        NULL
    UNION ALL
    SELECT 'film_language', 'consistency', 'error', (SELECT count(*) FROM film_language),
        NULL
)
SELECT *,
    CASE
        WHEN failures IS NULL THEN 'skipped'
        WHEN failures = 0 THEN 'pass'
        WHEN severity = 'warn' THEN 'warn'
        ELSE 'fail'
    END AS status
FROM lines
