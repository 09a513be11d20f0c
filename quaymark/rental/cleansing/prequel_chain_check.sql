-- Every film's walk along its prequels, one link at a time.
WITH RECURSIVE links AS (
    SELECT film_id, min(prequel_id) AS prequel_id FROM film WHERE film_id IS NOT NULL GROUP BY ALL
),
walks(film_id, here, passed) AS (
    SELECT film_id, film_id, []::BIGINT[] FROM links
    UNION ALL
    SELECT walks.film_id, prequel_id, list_append(passed, here)
    FROM walks JOIN links ON links.film_id = here
    WHERE prequel_id IS NOT NULL AND NOT list_contains(passed, here)
),
ends AS (
    SELECT *, list_position(passed, here) AS cycle_start FROM walks
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY film_id)
)
SELECT film_id,
    CASE WHEN cycle_start IS NOT NULL THEN 'cyclic'
        WHEN here IN (SELECT film_id FROM links) THEN 'rooted'
        ELSE 'broken' END AS outcome,
    CASE WHEN cycle_start IS NULL THEN here ELSE list_min(passed[cycle_start:]) END AS end_id,
    CASE WHEN cycle_start IS NULL THEN len(passed) END AS depth
FROM ends
