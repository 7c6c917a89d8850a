-- Monthly sales per outlet at each depth of the product hierarchy.
WITH lines AS (
    SELECT DISTINCT
        transactionno, transactiontime, transactiondate, salesoutletno, staffno, customerno,
        productno, quantity, unitprice, saleamount, productgroup, productcategory, producttype,
        date_trunc('month', transactiondate)::DATE AS month_start
    FROM sales_receipt
)
SELECT
    salesoutletno, month_start,
    (3 - bit_count(grouping(productgroup, productcategory, producttype)))::INT AS depth,
    productgroup, productcategory, producttype,
    count(*) AS line_count, count(DISTINCT transactionno) AS receipts,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(saleamount), 0)::DOUBLE AS revenue
FROM lines
GROUP BY salesoutletno, month_start, ROLLUP (productgroup, productcategory, producttype)
