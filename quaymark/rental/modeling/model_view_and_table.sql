-- Named actors after the load, for the view, and before it, for the table.
WITH loaded AS (
    SELECT * FROM raw_actor
    UNION ALL
    SELECT * FROM actor
    WHERE coalesce(actor_id > (SELECT max(actor_id) FROM raw_actor), actor_id IS NOT NULL)
       OR NOT EXISTS (SELECT 1 FROM raw_actor)
),
published AS (
    SELECT 'view' AS materialization, * FROM loaded
    UNION ALL
    SELECT 'table', * FROM raw_actor
)
SELECT * FROM published WHERE first_name IS NOT NULL OR last_name IS NOT NULL
