-- Each member's fifth by recency, frequency and spending.
WITH lines AS (
    SELECT DISTINCT
        transactionno, transactiontime, transactiondate, salesoutletno, staffno, customerno,
        productno, quantity, unitprice, saleamount
    FROM sales_receipt
    WHERE customerno IS NOT NULL AND transactiondate IS NOT NULL AND loyaltycardnumber <> 'NULL'
),
members AS (
    SELECT
        customerno,
        ((SELECT max(transactiondate) FROM lines) - max(transactiondate))::INT AS recency_days,
        count(DISTINCT transactionno) AS frequency, coalesce(sum(saleamount), 0) AS spent
    FROM lines
    GROUP BY customerno
)
SELECT
    customerno, recency_days, frequency, spent::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM members
