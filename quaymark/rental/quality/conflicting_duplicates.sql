-- Repeated keys and the columns that differ; inside a list, null counts as a value.
SELECT 'actor' AS table_name, actor_id AS key_value, count(*) AS row_count,
    count(DISTINCT actor) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [first_name]) > 1 THEN 'first_name' END,
        CASE WHEN count(DISTINCT [last_name]) > 1 THEN 'last_name' END,
        CASE WHEN count(DISTINCT [last_update]) > 1 THEN 'last_update' END
    ) AS differing_columns
FROM actor GROUP BY actor_id HAVING count(actor_id) > 1
UNION ALL
SELECT 'film' AS table_name, film_id AS key_value, count(*) AS row_count,
    count(DISTINCT film) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
        CASE WHEN count(DISTINCT [description]) > 1 THEN 'description' END,
        CASE WHEN count(DISTINCT [release_year]) > 1 THEN 'release_year' END,
        CASE WHEN count(DISTINCT [language_id]) > 1 THEN 'language_id' END,
        CASE WHEN count(DISTINCT [prequel_id]) > 1 THEN 'prequel_id' END,
        CASE WHEN count(DISTINCT [runtime_minutes]) > 1 THEN 'runtime_minutes' END,
        CASE WHEN count(DISTINCT [rental_rate]) > 1 THEN 'rental_rate' END,
        CASE WHEN count(DISTINCT [replacement_cost]) > 1 THEN 'replacement_cost' END,
        CASE WHEN count(DISTINCT [rating]) > 1 THEN 'rating' END,
        CASE WHEN count(DISTINCT [last_update]) > 1 THEN 'last_update' END
    ) AS differing_columns
FROM film GROUP BY film_id HAVING count(film_id) > 1
UNION ALL
SELECT 'inventory' AS table_name, inventory_id AS key_value, count(*) AS row_count,
    count(DISTINCT inventory) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [film_id]) > 1 THEN 'film_id' END,
        CASE WHEN count(DISTINCT [store_id]) > 1 THEN 'store_id' END,
        CASE WHEN count(DISTINCT [barcode]) > 1 THEN 'barcode' END,
        CASE WHEN count(DISTINCT [copy_state]) > 1 THEN 'copy_state' END,
        CASE WHEN count(DISTINCT [price_paid]) > 1 THEN 'price_paid' END,
        CASE WHEN count(DISTINCT [bought_on]) > 1 THEN 'bought_on' END,
        CASE WHEN count(DISTINCT [last_update]) > 1 THEN 'last_update' END
    ) AS differing_columns
FROM inventory GROUP BY inventory_id HAVING count(inventory_id) > 1
