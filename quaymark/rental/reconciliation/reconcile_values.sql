-- Per shared film key and column, the values found on one side only.
WITH sides AS (
    SELECT *, true AS in_source FROM film
    UNION ALL
    SELECT *, false FROM raw_film
),
texts AS (
    SELECT film_id, in_source, COLUMNS(* EXCLUDE (film_id, in_source))::VARCHAR
    FROM sides SEMI JOIN film USING (film_id) SEMI JOIN raw_film USING (film_id)
),
lone AS (
    SELECT film_id, column_name, value, bool_or(in_source) AS in_source
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (film_id, in_source)))
    )
    GROUP BY film_id, column_name, value
    HAVING count(DISTINCT in_source) = 1
)
SELECT film_id, column_name,
    count(*) FILTER (in_source) AS source_only_values,
    count(*) FILTER (NOT in_source) AS target_only_values,
    min(value) FILTER (in_source) AS source_example,
    min(value) FILTER (NOT in_source) AS target_example
FROM lone
GROUP BY ALL
