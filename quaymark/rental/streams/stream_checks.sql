-- Four graded checks per poll.
WITH flagged AS (
    SELECT *, count(*) OVER (PARTITION BY extracted_at, change_id) > 1 AS repeated,
        (film_id IN (SELECT film_id FROM film)) IS NOT TRUE AS no_film
    FROM inventory_feed
),
lines AS (
    SELECT extracted_at,
        unnest(['row_count', 'uniqueness', 'integrity', 'characteristics']) AS check_name,
        unnest(['info', 'warn', 'error', 'error']) AS severity,
        count(*) AS rows_checked,
        unnest([
            0,
            count(DISTINCT change_id) FILTER (repeated),
            count(film_id) FILTER (no_film),
            count(*) FILTER (inventory_id IS NULL OR last_update IS NULL)
        ]) AS failures
    FROM flagged
    GROUP BY extracted_at
)
SELECT *,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM lines
