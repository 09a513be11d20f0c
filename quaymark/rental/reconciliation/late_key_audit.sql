-- Each poll's inserts, judged against the greatest key of earlier polls.
WITH inserts AS (
    SELECT DISTINCT * FROM inventory_feed WHERE change_type = 'insert'
),
marked AS (
    SELECT *, max(inventory_id) OVER (
        ORDER BY extracted_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) AS mark
    FROM inserts
)
SELECT extracted_at, mark, count(*) AS new_rows,
    count(*) FILTER (inventory_id IS NULL) AS null_key_rows,
    count(*) FILTER (inventory_id <= mark) AS late_rows,
    count(inventory_id) FILTER (mark IS NULL OR inventory_id > mark) AS copied_rows
FROM marked
GROUP BY ALL
