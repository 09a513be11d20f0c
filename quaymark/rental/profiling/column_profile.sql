-- Exact figures for every source column.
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
),
counts AS (
    SELECT *, count(*) AS held FROM cells GROUP BY ALL
),
described AS (
    SELECT *,
        CASE WHEN data_type = 'VARCHAR' THEN length(value)::INTEGER END AS length,
        CASE WHEN data_type NOT IN ('VARCHAR', 'TIMESTAMP') THEN value::DECIMAL(21, 2) END AS number
    FROM declared LEFT JOIN counts USING (table_name, column_name)
)
SELECT table_name, column_name, coalesce(sum(held), 0)::BIGINT AS row_count,
    coalesce(sum(held) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values,
    coalesce(max(held) FILTER (value IS NOT NULL), 0) AS top_value_rows,
    CASE WHEN data_type = 'VARCHAR'
        THEN coalesce(sum(held) FILTER (trim(value, ' ') = ''), 0)::BIGINT END AS blank_rows,
    min(length) AS min_length, max(length) AS max_length,
    min(number) AS min_number, max(number) AS max_number
FROM described
GROUP BY table_name, column_name, data_type
