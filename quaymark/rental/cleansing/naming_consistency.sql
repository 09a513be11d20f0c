-- Spellings that share a folded form, and the commonest of each group.
WITH names(table_name, column_name, spelling) AS (
    SELECT 'category', 'name', name FROM category
    UNION ALL
    SELECT 'film_language', 'name', name FROM film_language
    UNION ALL
    SELECT 'actor', 'last_name', last_name FROM actor
    UNION ALL
    SELECT 'film', 'rating', rating FROM film
    UNION ALL
    SELECT 'inventory', 'copy_state', copy_state FROM inventory
),
spellings AS (
    SELECT *, lower(trim(spelling, ' ')) AS folded, count(*) AS row_count
    FROM names
    WHERE trim(spelling, ' ') <> ''
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (alike ORDER BY row_count DESC, spelling) AS preferred
FROM spellings
WINDOW alike AS (PARTITION BY table_name, column_name, folded)
QUALIFY count(*) OVER alike > 1
