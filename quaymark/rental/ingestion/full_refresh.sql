-- Nothing of the earlier landing table survives.
SELECT * FROM film
