-- Source and landed row counts; four tables have not landed yet.
WITH counts(table_name, source_rows, target_rows) AS (
    SELECT 'actor', count(*), (SELECT count(*) FROM raw_actor) FROM actor
    UNION ALL
    SELECT 'category', count(*), NULL FROM category
    UNION ALL
    SELECT 'film', count(*), (SELECT count(*) FROM raw_film) FROM film
    UNION ALL
    SELECT 'film_actor', count(*), NULL FROM film_actor
    UNION ALL
    SELECT 'film_category', count(*), NULL FROM film_category
    UNION ALL
    SELECT 'film_language', count(*), NULL FROM film_language
    UNION ALL
    SELECT 'inventory', count(*), (SELECT count(*) FROM raw_inventory) FROM inventory
)
SELECT *, source_rows - target_rows AS difference,
    CASE WHEN difference = 0 THEN 'pass' ELSE 'warn' END AS status
FROM counts
