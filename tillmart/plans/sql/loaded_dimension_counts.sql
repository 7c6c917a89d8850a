-- Rows and ids per dimension.
-- uses: staff_dimension, customer_dimension, product_dimension, outlet_dimension, date_dimension
SELECT
    'staff' AS table_name, count(*) AS row_count, count(DISTINCT staff_id) AS id_count,
    count(*) - count(staff_id) AS null_id_rows
FROM staff_dimension
UNION ALL
SELECT 'customer', count(*), count(DISTINCT customer_id), count(*) - count(customer_id)
FROM customer_dimension
UNION ALL
SELECT 'product', count(*), count(DISTINCT product_id), count(*) - count(product_id)
FROM product_dimension
UNION ALL
SELECT 'sales_outlet', count(*), count(DISTINCT salesoutlet_id), count(*) - count(salesoutlet_id)
FROM outlet_dimension
UNION ALL
SELECT 'date', count(*), count(DISTINCT date_id), count(*) - count(date_id)
FROM date_dimension
