-- Keyed actor rows that are in no film.
SELECT actor_id, first_name, last_name
FROM actor ANTI JOIN film_actor USING (actor_id)
WHERE actor_id IS NOT NULL
