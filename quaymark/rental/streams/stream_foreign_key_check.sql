-- Each change's destination.
SELECT change_id, inventory_id, film_id,
    CASE
        WHEN film_id IS NULL OR film_id IN (SELECT film_id FROM raw_film) THEN 'landed'
        WHEN film_id IN (SELECT film_id FROM film) THEN 'waiting'
        ELSE 'quarantine'
    END AS destination
FROM inventory_feed
