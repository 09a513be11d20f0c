-- The greatest landed row, comparing columns in table order.
SELECT * FROM raw_inventory ORDER BY ALL DESC NULLS LAST LIMIT 1
