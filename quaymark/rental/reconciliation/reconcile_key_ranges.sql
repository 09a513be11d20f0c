-- Ranges of 100 keys, compared row by row.
WITH sides AS (
    SELECT *, true AS in_source FROM inventory
    UNION ALL
    SELECT *, false FROM raw_inventory
),
versions AS (
    SELECT * EXCLUDE (in_source),
        count(*) FILTER (in_source) AS at_source, count(*) FILTER (NOT in_source) AS at_target
    FROM sides
    GROUP BY ALL
)
SELECT ((inventory_id::HUGEINT - (inventory_id % 100 + 100) % 100) // 100)::BIGINT AS range_no,
    sum(at_source)::BIGINT AS source_rows, sum(at_target)::BIGINT AS target_rows,
    CASE
        WHEN target_rows = 0 THEN 'source_only'
        WHEN source_rows = 0 THEN 'target_only'
        WHEN bool_and(at_source = at_target) THEN 'equal'
        ELSE 'different'
    END AS state
FROM versions
GROUP BY range_no
