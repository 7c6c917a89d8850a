-- Inventory and target keys that are null or on no receipt.
WITH counts AS (SELECT DISTINCT * EXCLUDE (uploadno, uploaddate) FROM pastry_inventory),
goals AS (
    SELECT DISTINCT * EXCLUDE (uploadno, uploaddate), string_split(monthyear, ' ')[1] AS monthname
    FROM sales_target
),
orphans (table_name, key_name, key_value) AS (
    SELECT 'pastry_inventory', 'salesoutletno', salesoutletno::VARCHAR
    FROM counts ANTI JOIN sales_receipt USING (salesoutletno)
    UNION ALL
    SELECT 'pastry_inventory', 'productno', productno::VARCHAR
    FROM counts ANTI JOIN sales_receipt USING (productno)
    UNION ALL
    SELECT 'pastry_inventory', 'transactiondate', transactiondate::VARCHAR
    FROM counts ANTI JOIN sales_receipt USING (transactiondate)
    UNION ALL
    SELECT 'sales_target', 'salesoutletno', salesoutletno::VARCHAR
    FROM goals ANTI JOIN sales_receipt USING (salesoutletno)
    UNION ALL
    SELECT 'sales_target', 'monthname', monthname
    FROM goals ANTI JOIN sales_receipt USING (monthname)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
