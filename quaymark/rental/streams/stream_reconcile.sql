-- Actor keys whose two sides disagree.
WITH sides AS (
    SELECT *, true AS in_source FROM actor
    UNION ALL
    SELECT *, false FROM raw_actor
)
SELECT actor_id, count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (NOT in_source) AS target_rows,
    max(last_update) FILTER (in_source) AS source_latest,
    max(last_update) FILTER (NOT in_source) AS target_latest,
    CASE
        WHEN target_rows = 0 THEN 'source_only'
        WHEN source_rows = 0 THEN 'target_only'
        WHEN source_rows <> target_rows THEN 'count_differs'
        WHEN source_latest IS DISTINCT FROM target_latest THEN 'time_differs'
    END AS state
FROM sides
WHERE actor_id IS NOT NULL
GROUP BY actor_id
HAVING state IS NOT NULL
