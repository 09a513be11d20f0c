-- Rows whose table's condition is true.
SELECT 'actor' AS table_name, actor_id AS row_key, last_update
FROM actor WHERE coalesce(first_name, last_name) IS NOT NULL
UNION ALL
SELECT 'category' AS table_name, category_id AS row_key, last_update
FROM category WHERE name IS NOT NULL
UNION ALL
SELECT 'film' AS table_name, film_id AS row_key, last_update
FROM film WHERE release_year BETWEEN 1901 AND 2024
