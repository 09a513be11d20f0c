-- The inventory with strictly spelled barcodes, prices and dates converted.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(barcode, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(barcode, ' ') AS BIGINT) END AS code,
        CASE WHEN regexp_full_match(price_paid, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(price_paid, ' ') AS DECIMAL(18, 2)) END AS amount,
        try_cast(amount AS DECIMAL(8, 2)) AS price,
        CASE WHEN regexp_full_match(bought_on, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                AND trim(bought_on, ' ') NOT LIKE '0000%'
            THEN try_cast(trim(bought_on, ' ') AS DATE) END AS day
    FROM inventory
)
SELECT inventory_id, film_id, store_id, code AS barcode, copy_state, price AS price_paid,
    day AS bought_on, last_update,
    (typed.barcode IS NOT NULL AND code IS NULL)::INTEGER
        + (typed.price_paid IS NOT NULL AND price IS NULL)::INTEGER
        + (typed.bought_on IS NOT NULL AND day IS NULL)::INTEGER AS bad_values
FROM typed
