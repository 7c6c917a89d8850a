-- Receipt rows per date before and after the increment.
SELECT
    transactiondate AS date,
    count(*) FILTER (uploaddate < '2024-03-01') AS rows_before,
    count(*) AS rows_after,
    rows_after > rows_before AS touched,
    sum(saleamount)::DOUBLE AS saleamount
FROM sales_receipt
GROUP BY transactiondate
