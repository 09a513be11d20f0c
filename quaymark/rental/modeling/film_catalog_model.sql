-- One wide row per film key.
WITH latest AS (
    SELECT * FROM film
    WHERE film_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY film_id ORDER BY last_update DESC, title DESC, language_id DESC
    ) = 1
)
SELECT film_id, title,
    (SELECT min(name) FROM film_language WHERE language_id = latest.language_id) AS language_name,
    (SELECT string_agg(DISTINCT name, '|' ORDER BY name)
     FROM film_category JOIN category USING (category_id)
     WHERE film_id = latest.film_id) AS categories,
    (SELECT count(DISTINCT actor_id) FROM film_actor JOIN actor USING (actor_id)
     WHERE film_id = latest.film_id) AS actor_count,
    (SELECT count(DISTINCT inventory_id) FROM inventory WHERE film_id = latest.film_id)
        AS copy_count,
    (SELECT count(DISTINCT store_id) FROM inventory WHERE film_id = latest.film_id) AS store_count
FROM latest
