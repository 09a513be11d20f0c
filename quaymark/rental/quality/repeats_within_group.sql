-- Films with more cast entries than distinct actors.
SELECT film_id, count(actor_id) AS cast_entries, count(DISTINCT actor_id) AS distinct_actors
FROM film_actor
GROUP BY film_id
HAVING cast_entries <> distinct_actors
