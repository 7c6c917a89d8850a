-- Days from each record's trading date to its first upload, summed up per feed and outlet.
WITH records (table_name, salesoutletno, delay) AS (
    SELECT 'sales_receipt', salesoutletno, min(uploaddate) - transactiondate
    FROM sales_receipt
    GROUP BY
        transactionno, transactiontime, transactiondate, salesoutletno, staffno, customerno,
        productno, quantity, unitprice, saleamount
    UNION ALL
    SELECT 'pastry_inventory', salesoutletno, min(uploaddate) - transactiondate
    FROM pastry_inventory
    GROUP BY
        salesoutletno, productno, stoctquantity, soldquantity, waste, wastepercentage,
        transactiondate
)
SELECT
    table_name, salesoutletno, count(*) AS record_count, count(*) FILTER (delay > 7) AS late_count,
    max(delay)::INT AS max_delay_days, avg(delay) AS mean_delay_days
FROM records
WHERE delay IS NOT NULL
GROUP BY ALL
