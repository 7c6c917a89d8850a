-- Work done and two ratios per staff number and week.
WITH lines AS (
    SELECT DISTINCT
        transactionno, transactiontime, transactiondate, salesoutletno, staffno, customerno,
        productno, quantity, unitprice, saleamount, productcategory
    FROM sales_receipt
    WHERE staffno IS NOT NULL AND transactiondate IS NOT NULL
)
SELECT
    staffno, date_trunc('week', transactiondate)::DATE AS week_start,
    count(DISTINCT transactiondate) AS days_worked, count(DISTINCT salesoutletno) AS outlets,
    count(DISTINCT transactionno) AS receipts, coalesce(sum(saleamount), 0)::DOUBLE AS revenue,
    revenue / nullif(receipts, 0) AS revenue_per_receipt,
    avg((productcategory NOT IN ('Tea', 'Coffee', 'Drinking Chocolate'))::INT) AS other_share
FROM lines
GROUP BY staffno, week_start
