-- Keys with several dimension rows, from one row per version and attribute.
-- uses: sale_lines, staff_dimension, customer_dimension, product_dimension
-- uses: outlet_dimension, date_dimension
WITH staff AS (SELECT [COLUMNS(* EXCLUDE (staff_id))::VARCHAR] AS '\0' FROM staff_dimension),
customers AS (SELECT [COLUMNS(* EXCLUDE (customer_id))::VARCHAR] AS '\0' FROM customer_dimension),
products AS (SELECT [COLUMNS(* EXCLUDE (product_id))::VARCHAR] AS '\0' FROM product_dimension),
outlets AS (SELECT [COLUMNS(* EXCLUDE (salesoutlet_id))::VARCHAR] AS '\0' FROM outlet_dimension),
days AS (SELECT [COLUMNS(* EXCLUDE (date_id, month_id))::VARCHAR] AS '\0' FROM date_dimension),
cells (dimension, boxed_key, attribute, boxed_value) AS (
    SELECT 'staff', * FROM (UNPIVOT staff ON COLUMNS(* EXCLUDE (staffno)))
    UNION ALL SELECT 'customer', * FROM (UNPIVOT customers ON COLUMNS(* EXCLUDE (customerno)))
    UNION ALL SELECT 'product', * FROM (UNPIVOT products ON COLUMNS(* EXCLUDE (productno)))
    UNION ALL SELECT 'sales_outlet', * FROM (UNPIVOT outlets ON COLUMNS(* EXCLUDE (salesoutletno)))
    UNION ALL SELECT 'date', * FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (date)))
),
changes AS (
    SELECT
        dimension, boxed_key[1] AS natural_key, count(*) AS versions,
        replace(attribute, 'neighbourhood', 'neighorhood') AS feed_column
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT boxed_value) > 1
),
carried (dimension, natural_key, line_count) AS (
    SELECT 'staff', staffno::VARCHAR, count(*) FROM sale_lines GROUP BY ALL
    UNION ALL SELECT 'customer', customerno::VARCHAR, count(*) FROM sale_lines GROUP BY ALL
    UNION ALL SELECT 'product', productno::VARCHAR, count(*) FROM sale_lines GROUP BY ALL
    UNION ALL SELECT 'sales_outlet', salesoutletno::VARCHAR, count(*) FROM sale_lines GROUP BY ALL
    UNION ALL SELECT 'date', transactiondate::VARCHAR, count(*) FROM sale_lines GROUP BY ALL
)
SELECT
    dimension, natural_key, versions,
    string_agg(feed_column, ',' ORDER BY feed_column) AS changed_columns, line_count
FROM changes JOIN carried USING (dimension, natural_key)
GROUP BY ALL
