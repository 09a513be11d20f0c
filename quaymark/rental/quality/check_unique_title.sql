-- Repeated titles, as stored and folded.
WITH titles(comparison, title) AS (
    SELECT 'exact', title FROM film
    UNION ALL
    SELECT 'folded', lower(rtrim(title, ' ')) FROM film
)
SELECT *, count(*) AS row_count FROM titles GROUP BY ALL HAVING row_count > 1
