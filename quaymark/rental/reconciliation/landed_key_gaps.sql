-- Holes between neighbouring landed keys, and the source keys inside them.
WITH landed AS (
    SELECT DISTINCT inventory_id::HUGEINT AS id FROM raw_inventory WHERE inventory_id IS NOT NULL
),
gaps AS (
    SELECT id + 1 AS gap_start, lead(id) OVER (ORDER BY id) - 1 AS gap_end
    FROM landed
    QUALIFY gap_start <= gap_end
)
SELECT gap_start::BIGINT AS gap_start, gap_end::BIGINT AS gap_end,
    count(DISTINCT inventory_id) AS source_keys
FROM gaps LEFT JOIN inventory ON inventory_id BETWEEN gap_start AND gap_end
GROUP BY ALL
