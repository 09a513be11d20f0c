-- Inventory faults by store and month, with subtotals.
WITH flagged AS (
    SELECT store_id, date_trunc('month', last_update)::DATE AS month_start,
        inventory_id IS NULL AS no_key,
        film_id IS NOT NULL AND (film_id IN (SELECT film_id FROM film)) IS NOT TRUE AS no_film,
        coalesce(price_paid, '') = '' AS no_price
    FROM inventory
)
SELECT ['store_month', 'store', 'month', 'all'][grouping(store_id, month_start) + 1] AS grain,
    store_id, month_start, count(*) AS rows_checked,
    count(*) FILTER (no_key) AS missing_key,
    count(*) FILTER (no_film) AS unknown_film,
    count(*) FILTER (no_price) AS missing_price,
    count(*) FILTER (NOT (no_key OR no_film OR no_price)) AS sound_rows,
    sound_rows / rows_checked AS pass_rate
FROM flagged
GROUP BY CUBE (store_id, month_start)
HAVING count(*) > 0
