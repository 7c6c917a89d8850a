-- The days between an outlet's trading days, and those of them with counted pastry sales.
WITH gaps AS (
    SELECT
        salesoutletno, transactiondate + 1 AS first_day,
        lead(transactiondate) OVER (PARTITION BY salesoutletno ORDER BY transactiondate) - 1
            AS last_day
    FROM (SELECT DISTINCT salesoutletno, transactiondate FROM sales_receipt)
    WHERE salesoutletno IS NOT NULL AND transactiondate IS NOT NULL
    QUALIFY last_day >= first_day
)
SELECT
    gaps.*, (last_day - first_day + 1)::INT AS day_count,
    count(DISTINCT transactiondate) AS days_with_pastry_sales
FROM gaps
LEFT JOIN pastry_inventory AS counts
    ON counts.salesoutletno = gaps.salesoutletno
    AND transactiondate BETWEEN first_day AND last_day AND soldquantity > 0
GROUP BY ALL
