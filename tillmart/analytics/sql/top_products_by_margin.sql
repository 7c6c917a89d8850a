-- The five products with the greatest margin per outlet and month.
WITH lines AS (
    SELECT DISTINCT
        transactionno, transactiontime, transactiondate, salesoutletno, staffno, customerno,
        productno, quantity, unitprice, saleamount, currentwholesaleprice,
        saleamount - quantity * currentwholesaleprice AS earned
    FROM sales_receipt
    WHERE salesoutletno IS NOT NULL AND transactiondate IS NOT NULL AND productno IS NOT NULL
),
products AS (
    SELECT
        salesoutletno, date_trunc('month', transactiondate)::DATE AS month_start, productno,
        sum(quantity)::BIGINT AS units, sum(earned) AS earned
    FROM lines
    WHERE lines.earned IS NOT NULL
    GROUP BY ALL
)
SELECT
    salesoutletno, month_start, (row_number() OVER best_first)::INT AS place,
    productno, units, earned::DOUBLE AS margin
FROM products
WINDOW best_first AS (PARTITION BY salesoutletno, month_start ORDER BY earned DESC, productno)
QUALIFY place <= 5
