-- Repeated keys, null being one key.
WITH keys(table_name, key_value) AS (
    SELECT 'actor', actor_id FROM actor
    UNION ALL
    SELECT 'category', category_id FROM category
    UNION ALL
    SELECT 'film', film_id FROM film
    UNION ALL
    SELECT 'film_language', language_id FROM film_language
    UNION ALL
    SELECT 'inventory', inventory_id FROM inventory
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING row_count > 1
