-- The unique and not-null tests of each model's first column.
WITH models(model_name, materialization) AS (
    VALUES ('starter_table', 'table'), ('starter_view', 'view'),
        ('source_actors', 'view'), ('matched_actors', 'view')
),
ids(model_name, id) AS (
    VALUES ('starter_table', 1), ('starter_table', NULL), ('starter_view', 1)
    UNION ALL
    SELECT 'source_actors', actor_id FROM actor
    UNION ALL
    SELECT 'matched_actors', actor_id FROM raw_actor JOIN actor USING (actor_id)
),
counts AS (
    SELECT model_name, id, count(*) AS held FROM ids GROUP BY ALL
),
lines AS (
    SELECT model_name, unnest(['unique', 'not_null']) AS test_name, materialization,
        coalesce(sum(held), 0)::BIGINT AS rows_checked,
        unnest([
            count(id) FILTER (held > 1), coalesce(sum(held) FILTER (id IS NULL), 0)::BIGINT
        ]) AS failures
    FROM models LEFT JOIN counts USING (model_name)
    GROUP BY model_name, materialization
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM lines
