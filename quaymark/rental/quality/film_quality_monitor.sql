-- The four graded checks of the film catalog.
WITH lines(table_name, check_name, severity, rows_checked, failures) AS (
    SELECT 'film', 'row_count', 'info', (SELECT count(*) FROM film),
        0
    UNION ALL
    SELECT 'film', 'uniqueness', 'warn', (SELECT count(*) FROM film),
        (SELECT count(*) FROM (SELECT 1 FROM film GROUP BY title HAVING count(*) > 1))
    UNION ALL
    SELECT 'film', 'integrity', 'error', (SELECT count(*) FROM film),
        (SELECT count(*) FROM film ANTI JOIN film_category USING (film_id))
    UNION ALL
    SELECT 'film_actor', 'consistency', 'error', (SELECT count(*) FROM film_actor),
        (SELECT count(*) FROM (SELECT 1 FROM film_actor GROUP BY actor_id, film_id
             HAVING count(*) > 1))
)
SELECT *,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM lines
