-- The latest change of each changed film, and all other landed rows.
WITH winners AS (
    SELECT * FROM film
    WHERE film_id IS NOT NULL
      AND (last_update > (SELECT max(last_update) FROM raw_film)
           OR (SELECT max(last_update) FROM raw_film) IS NULL)
    QUALIFY row_number() OVER (
        PARTITION BY film_id
        ORDER BY last_update DESC, title DESC, description DESC, release_year DESC,
            language_id DESC, prequel_id DESC, runtime_minutes DESC, rental_rate DESC,
            replacement_cost DESC, rating DESC
    ) = 1
)
SELECT * FROM raw_film ANTI JOIN winners USING (film_id)
UNION ALL
SELECT * FROM winners
