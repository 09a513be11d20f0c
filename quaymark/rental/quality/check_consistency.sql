-- Repeated non-null values.
WITH cells(table_name, column_name, checked_value) AS (
    SELECT 'category', 'category_id', category_id::VARCHAR FROM category
    UNION ALL
    SELECT 'inventory', 'barcode', barcode FROM inventory
)
SELECT *, count(checked_value) AS row_count FROM cells GROUP BY ALL HAVING row_count > 1
