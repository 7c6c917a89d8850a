-- Rows, rows that lack an id, and the control total per fact.
-- uses: receipt_fact, daily_target_fact, inventory_fact
SELECT
    'sales_receipt' AS table_name, count(*) AS row_count,
    count(*) - count(date_id || salesoutlet_id || staff_id || customer_id || product_id)
        AS unlinked_rows,
    sum(saleamount)::DOUBLE AS total
FROM receipt_fact
UNION ALL
SELECT
    'sales_target', count(*), count(*) - count(month_id || salesoutlet_id), sum(totalgoal)::DOUBLE
FROM daily_target_fact
UNION ALL
SELECT
    'pastry_inventory', count(*), count(*) - count(date_id || salesoutlet_id || product_id),
    sum(stoctquantity)::DOUBLE
FROM inventory_fact
