-- Film rows without a category link.
SELECT film_id, title FROM film ANTI JOIN film_category USING (film_id)
