-- Daily figures per outlet, with its revenue of the past week and of 52 weeks earlier.
-- uses: sale_lines
WITH days AS (
    SELECT
        salesoutletno, transactiondate, count(DISTINCT transactionno) AS receipts,
        coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(saleamount), 0) AS amount
    FROM sale_lines
    WHERE salesoutletno IS NOT NULL AND transactiondate IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.* EXCLUDE (amount),
    today.amount::DOUBLE AS revenue,
    today.amount::DOUBLE / nullif(today.receipts, 0) AS revenue_per_receipt,
    (sum(other.amount) FILTER (today.transactiondate - other.transactiondate BETWEEN 0 AND 6))
        ::DOUBLE AS revenue_7_days,
    (sum(other.amount) FILTER (today.transactiondate - other.transactiondate = 364))::DOUBLE
        AS revenue_year_ago
FROM days AS today JOIN days AS other ON other.salesoutletno = today.salesoutletno
GROUP BY ALL
