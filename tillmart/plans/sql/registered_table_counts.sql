-- Rows and dates per table after the first load and after the increment.
WITH stored AS (
    SELECT 'sales_receipt' AS table_name, uploaddate, [transactiondate] AS folder FROM sales_receipt
    UNION ALL SELECT 'pastry_inventory', uploaddate, [transactiondate] FROM pastry_inventory
    UNION ALL SELECT 'sales_target', uploaddate, NULL FROM sales_target
),
passes AS (
    SELECT unnest([1, 2]) AS pass_no, table_name
    FROM (VALUES ('sales_receipt'), ('pastry_inventory'), ('sales_target')) AS feeds (table_name)
)
SELECT
    pass_no, table_name,
    count(uploaddate) FILTER (pass_no = 2 OR uploaddate < '2024-03-01') AS row_count,
    count(DISTINCT folder) FILTER (pass_no = 2 OR uploaddate < '2024-03-01') AS partition_count
FROM passes LEFT JOIN stored USING (table_name)
GROUP BY ALL
