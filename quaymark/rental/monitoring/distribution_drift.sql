-- The population stability index between landed and pending rows.
WITH new_film AS (
    SELECT * FROM film
    WHERE coalesce(film_id > (SELECT max(film_id) FROM raw_film), film_id IS NOT NULL)
),
new_inventory AS (
    SELECT * FROM inventory
    WHERE coalesce(inventory_id > (SELECT max(inventory_id) FROM raw_inventory),
        inventory_id IS NOT NULL)
),
watched(table_name, column_name) AS (
    VALUES ('film', 'rating'), ('film', 'language_id'), ('film', 'rental_rate'),
        ('inventory', 'copy_state'), ('inventory', 'store_id')
),
cells AS (
    SELECT 'film' AS table_name, false AS is_new, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_film)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'film' AS table_name, true AS is_new, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM new_film)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory' AS table_name, false AS is_new, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_inventory)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory' AS table_name, true AS is_new, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM new_inventory)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
classes AS (
    SELECT table_name, column_name,
        count(*) FILTER (NOT is_new) AS old_held, count(*) FILTER (is_new) AS new_held,
        (old_held + 1) / sum(old_held + 1) OVER all_classes AS old_share,
        (new_held + 1) / sum(new_held + 1) OVER all_classes AS new_share
    FROM cells SEMI JOIN watched USING (table_name, column_name)
    GROUP BY table_name, column_name, value
    WINDOW all_classes AS (PARTITION BY table_name, column_name)
)
SELECT table_name, column_name,
    coalesce(sum(old_held), 0)::BIGINT AS old_rows, coalesce(sum(new_held), 0)::BIGINT AS new_rows,
    count(old_held) AS value_count, count(*) FILTER (old_held = 0) AS unseen_values,
    CASE WHEN old_rows > 0 AND new_rows > 0
        THEN sum((new_share - old_share) * ln(new_share / old_share)) END AS stability_index
FROM watched LEFT JOIN classes USING (table_name, column_name)
GROUP BY table_name, column_name
