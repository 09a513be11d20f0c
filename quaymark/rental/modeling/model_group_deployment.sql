-- The grouped models as deployed under their declared settings.
SELECT * FROM (VALUES
    ('starter_table', 'models', 'table', 2::BIGINT),
    ('starter_view', 'models', 'view', 1),
    ('source_actors', 'source_models', 'view', (SELECT count(*) FROM actor)),
    ('matched_actors', 'target_models', 'view',
        (SELECT count(*) FROM raw_actor JOIN actor USING (actor_id)))
) AS deployed (model_name, namespace_name, materialization, row_count)
