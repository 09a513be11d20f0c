-- Each source table's size.
WITH sizes(table_name, row_count) AS (
    SELECT 'actor', count(*) FROM actor
    UNION ALL
    SELECT 'category', count(*) FROM category
    UNION ALL
    SELECT 'film', count(*) FROM film
    UNION ALL
    SELECT 'film_actor', count(*) FROM film_actor
    UNION ALL
    SELECT 'film_category', count(*) FROM film_category
    UNION ALL
    SELECT 'film_language', count(*) FROM film_language
    UNION ALL
    SELECT 'inventory', count(*) FROM inventory
)
SELECT *, row_count > 0 AS passed FROM sizes
