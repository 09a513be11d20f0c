-- The films with titles cut to 40 code points and descriptions to 200.
SELECT * REPLACE (left(title, 40) AS title, left(description, 200) AS description),
    coalesce(length(film.title) > 40 OR length(film.description) > 200, false) AS was_cut
FROM film
