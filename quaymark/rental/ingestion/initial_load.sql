-- The columns, types and counts that the landing tables must share with their sources.
WITH declared AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_no, data_type
    FROM information_schema.columns
    WHERE table_name IN (
        'actor', 'category', 'film', 'film_actor', 'film_category', 'film_language', 'inventory'
    )
),
cells AS (
    SELECT 'actor' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM actor)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'category' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM category)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'film' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM film)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'film_actor' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM film_actor)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'film_category' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM film_category)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'film_language' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM film_language)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT 'raw_' || declared.table_name AS table_name, declared.column_name, column_no,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(value) AS null_rows
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
