-- Child rows without a parent.
WITH unmatched(table_name, column_name, row_key, missing_value) AS (
    SELECT 'film', 'language_id', film_id, language_id
    FROM film ANTI JOIN film_language USING (language_id)
    UNION ALL
    SELECT 'film_actor', 'actor_id', film_id, actor_id
    FROM film_actor ANTI JOIN actor USING (actor_id)
    UNION ALL
    SELECT 'inventory', 'film_id', inventory_id, film_id
    FROM inventory ANTI JOIN film USING (film_id)
)
SELECT * FROM unmatched WHERE missing_value IS NOT NULL
