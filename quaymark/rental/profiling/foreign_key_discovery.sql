-- Overlap between each id column and each table's key.
WITH children(child_table, child_column, ids) AS (
    SELECT 'actor', 'actor_id', list(DISTINCT actor_id) FROM actor
    UNION ALL
    SELECT 'category', 'category_id', list(DISTINCT category_id) FROM category
    UNION ALL
    SELECT 'film', 'film_id', list(DISTINCT film_id) FROM film
    UNION ALL
    SELECT 'film', 'language_id', list(DISTINCT language_id) FROM film
    UNION ALL
    SELECT 'film', 'prequel_id', list(DISTINCT prequel_id) FROM film
    UNION ALL
    SELECT 'film_actor', 'actor_id', list(DISTINCT actor_id) FROM film_actor
    UNION ALL
    SELECT 'film_actor', 'film_id', list(DISTINCT film_id) FROM film_actor
    UNION ALL
    SELECT 'film_category', 'film_id', list(DISTINCT film_id) FROM film_category
    UNION ALL
    SELECT 'film_category', 'category_id', list(DISTINCT category_id) FROM film_category
    UNION ALL
    SELECT 'film_language', 'language_id', list(DISTINCT language_id) FROM film_language
    UNION ALL
    SELECT 'inventory', 'inventory_id', list(DISTINCT inventory_id) FROM inventory
    UNION ALL
    SELECT 'inventory', 'film_id', list(DISTINCT film_id) FROM inventory
    UNION ALL
    SELECT 'inventory', 'store_id', list(DISTINCT store_id) FROM inventory
),
keys(child_table, child_column) AS (
    VALUES
        ('actor', 'actor_id'),
        ('category', 'category_id'),
        ('film', 'film_id'),
        ('film_language', 'language_id'),
        ('inventory', 'inventory_id')
),
id_sets AS (
    SELECT * REPLACE (list_distinct(coalesce(ids, [])) AS ids) FROM children
),
parents(parent_table, parent_column, parent_ids) AS (
    SELECT * FROM id_sets SEMI JOIN keys USING (child_table, child_column)
)
SELECT child_table, child_column, parent_table,
    len(ids) AS child_values, len(parent_ids) AS parent_values,
    len(list_intersect(ids, parent_ids)) AS shared_values,
    shared_values / nullif(child_values, 0) AS containment,
    shared_values / nullif(parent_values, 0) AS coverage
FROM id_sets JOIN parents ON child_table <> parent_table OR child_column <> parent_column
