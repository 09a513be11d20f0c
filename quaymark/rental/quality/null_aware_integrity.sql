-- The integrity checks under three-valued logic.
SELECT 'actor' AS table_name, actor_id AS row_key, actor_id AS checked_value
FROM actor WHERE actor_id NOT IN (SELECT actor_id FROM film_actor)
UNION ALL
SELECT 'film', film_id, language_id
FROM film WHERE language_id NOT IN (SELECT language_id FROM film_language)
