-- Each key's latest source row, or its latest landed row flagged as deleted.
WITH source AS (
    SELECT * FROM actor
    WHERE actor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY actor_id ORDER BY last_update DESC, first_name DESC, last_name DESC
    ) = 1
),
landed AS (
    SELECT * FROM raw_actor
    WHERE actor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY actor_id ORDER BY last_update DESC, first_name DESC, last_name DESC
    ) = 1
),
same AS (
    SELECT * FROM source INTERSECT SELECT * FROM landed
)
SELECT *, false AS is_deleted,
    CASE
        WHEN actor_id IN (SELECT actor_id FROM same) THEN 'unchanged'
        WHEN actor_id IN (SELECT actor_id FROM landed) THEN 'updated'
        ELSE 'inserted'
    END AS sync_action
FROM source
UNION ALL
SELECT *, true, 'deleted' FROM landed ANTI JOIN source USING (actor_id)
