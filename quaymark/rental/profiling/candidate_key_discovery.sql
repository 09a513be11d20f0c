-- Distinct values of every column and column pair; a single column is paired with itself.
WITH declared AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_no, data_type
    FROM information_schema.columns
    WHERE table_name IN (
        'film_actor', 'film_category', 'inventory'
    )
),
candidates AS (
    SELECT table_name, a.column_name AS first_column, b.column_name AS second_column
    FROM declared AS a JOIN declared AS b USING (table_name)
    WHERE a.column_no <= b.column_no
),
records AS (
    SELECT 'film_actor' AS table_name, to_json(film_actor) AS record FROM film_actor
    UNION ALL
    SELECT 'film_category' AS table_name, to_json(film_category) AS record FROM film_category
    UNION ALL
    SELECT 'inventory' AS table_name, to_json(inventory) AS record FROM inventory
),
pairs AS (
    SELECT table_name,
        concat_ws(',', first_column, nullif(second_column, first_column)) AS candidate,
        record, record ->> first_column AS a, record ->> second_column AS b
    FROM candidates LEFT JOIN records USING (table_name)
)
SELECT table_name, candidate, count(record) AS row_count,
    count(record) FILTER (a IS NULL OR b IS NULL) AS null_rows,
    count(DISTINCT [a, b]) FILTER (a IS NOT NULL AND b IS NOT NULL) AS distinct_values,
    row_count - null_rows - distinct_values AS surplus_rows,
    row_count > 0 AND null_rows = 0 AND surplus_rows = 0 AS is_key,
    rank() OVER (PARTITION BY table_name ORDER BY distinct_values DESC)::INTEGER AS key_rank
FROM pairs
GROUP BY table_name, candidate
