-- Each key's rows on both sides.
WITH sides AS (
    SELECT *, true AS in_source FROM inventory
    UNION ALL
    SELECT *, false FROM raw_inventory
)
SELECT inventory_id, count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (NOT in_source) AS target_rows,
    CASE
        WHEN target_rows = 0 THEN 'source_only'
        WHEN source_rows = 0 THEN 'target_only'
        ELSE 'matched'
    END AS state
FROM sides
WHERE inventory_id IS NOT NULL
GROUP BY inventory_id
