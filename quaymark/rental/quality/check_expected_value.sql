-- Four scalar answers beside their expected values.
WITH answers(check_name, observed, expected) AS (
    SELECT 'inventory_rows', count(*), 1::BIGINT FROM inventory
    UNION ALL
    SELECT 'null_cast_actors', count(*) - count(actor_id), 0 FROM film_actor
    UNION ALL
    SELECT 'language_count', count(DISTINCT language_id), 30 FROM film_language
    UNION ALL
    SELECT 'latest_release_year', max(release_year), 2024 FROM film
)
SELECT *, coalesce(observed = expected, false) AS passed FROM answers
