-- Landed films for all ages with a plausible year.
SELECT film_id, title, release_year, rating
FROM raw_film
WHERE release_year BETWEEN 1901 AND 2024 AND rating = 'ALL'
