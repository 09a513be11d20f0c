-- Repeated pairs of actor and film.
SELECT actor_id, film_id, count(*) AS row_count FROM film_actor GROUP BY ALL HAVING row_count > 1
