-- Rows whose table's condition is false or unknown.
SELECT 'actor' AS table_name, actor_id AS row_key, last_update
FROM actor WHERE first_name IS NULL AND last_name IS NULL
UNION ALL
SELECT 'category' AS table_name, category_id AS row_key, last_update
FROM category WHERE name IS NULL
UNION ALL
SELECT 'film' AS table_name, film_id AS row_key, last_update
FROM film WHERE (release_year BETWEEN 1901 AND 2024) IS NOT TRUE
UNION ALL
SELECT 'film_actor' AS table_name, film_id AS row_key, last_update
FROM film_actor WHERE actor_id IS NULL
UNION ALL
SELECT 'film_category' AS table_name, film_id AS row_key, last_update
FROM film_category WHERE category_id IS NULL
