-- Each film row's broken rules and where they send it.
WITH judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN film_id IS NULL THEN 'key_missing' END,
        CASE WHEN count(film_id) OVER (PARTITION BY film_id) > 1 THEN 'key_repeated' END,
        CASE WHEN language_id IS NOT NULL
            AND (language_id IN (SELECT language_id FROM film_language)) IS NOT TRUE
            THEN 'language_unknown' END,
        CASE WHEN (film_id IN (SELECT film_id FROM film_category)) IS NOT TRUE
            THEN 'no_category' END,
        CASE WHEN (release_year BETWEEN 1901 AND 2024) IS NOT TRUE THEN 'year_invalid' END
    ) AS reasons
    FROM film
)
SELECT film_id, title, release_year, language_id,
    CASE WHEN reasons = '' THEN 'landed' ELSE 'quarantine' END AS destination, reasons
FROM judged
