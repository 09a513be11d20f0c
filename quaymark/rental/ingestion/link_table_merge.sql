-- What a first merge lands: each pair once, with its latest write.
SELECT actor_id, film_id, max(last_update) AS last_update FROM film_actor GROUP BY ALL
