-- The top-level fields and JSON types of the exported objects.
WITH lines AS (
    SELECT exported_at, CASE WHEN json_valid(line_text) THEN
            CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text END
        END AS record
    FROM film_export
),
members AS (
    SELECT *, unnest(json_keys(record)) AS field_name FROM lines
),
typed AS (
    SELECT exported_at, field_name,
        json_type(record, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        CASE WHEN field_name IN ('title', 'rating') THEN 'string'
            WHEN field_name IN ('film_id', 'release_year', 'language_id', 'rental_rate')
            THEN 'number' END AS declared_type
    FROM members
)
SELECT field_name, json_type, count(*) AS line_count,
    min(exported_at) AS first_seen, max(exported_at) AS last_seen,
    CASE WHEN declared_type IS NULL THEN 'undeclared'
        WHEN json_type IN (declared_type, 'null') THEN 'declared'
        ELSE 'type_changed' END AS finding
FROM typed
GROUP BY field_name, json_type, declared_type
