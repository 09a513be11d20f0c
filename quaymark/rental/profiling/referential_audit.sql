-- Orphans, unused parents and fan-out of every foreign key.
WITH links(child_table, child_column, parent_table) AS (
    VALUES
        ('film', 'language_id', 'film_language'),
        ('film', 'prequel_id', 'film'),
        ('film_actor', 'actor_id', 'actor'),
        ('film_actor', 'film_id', 'film'),
        ('film_category', 'category_id', 'category'),
        ('film_category', 'film_id', 'film'),
        ('inventory', 'film_id', 'film')
),
children(child_table, child_column, value, held) AS (
    SELECT 'film', 'language_id', language_id, count(*) FROM film GROUP BY language_id
    UNION ALL
    SELECT 'film', 'prequel_id', prequel_id, count(*) FROM film GROUP BY prequel_id
    UNION ALL
    SELECT 'film_actor', 'actor_id', actor_id, count(*) FROM film_actor GROUP BY actor_id
    UNION ALL
    SELECT 'film_actor', 'film_id', film_id, count(*) FROM film_actor GROUP BY film_id
    UNION ALL
    SELECT 'film_category', 'category_id', category_id, count(*) FROM film_category
        GROUP BY category_id
    UNION ALL
    SELECT 'film_category', 'film_id', film_id, count(*) FROM film_category GROUP BY film_id
    UNION ALL
    SELECT 'inventory', 'film_id', film_id, count(*) FROM inventory GROUP BY film_id
),
parents(parent_table, value) AS (
    SELECT DISTINCT 'actor', actor_id FROM actor WHERE actor_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'category', category_id FROM category WHERE category_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'film', film_id FROM film WHERE film_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'film_language', language_id FROM film_language WHERE language_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'inventory', inventory_id FROM inventory WHERE inventory_id IS NOT NULL
),
matched AS (
    SELECT child_table, child_column, value, held, parent.value IS NOT NULL AS has_parent
    FROM children
    FULL JOIN (SELECT * FROM links JOIN parents USING (parent_table)) AS parent
        USING (child_table, child_column, value)
)
SELECT child_table, child_column, parent_table, coalesce(sum(held), 0)::BIGINT AS child_rows,
    coalesce(sum(held) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(held) FILTER (value IS NOT NULL AND NOT has_parent), 0)::BIGINT AS orphan_rows,
    count(value) FILTER (NOT has_parent) AS orphan_keys,
    count(value) FILTER (held IS NULL) AS unused_parent_keys,
    coalesce(max(held) FILTER (has_parent), 0) AS max_children
FROM links LEFT JOIN matched USING (child_table, child_column)
GROUP BY ALL
