-- True lines and revenue per outlet and month beside those of the receipt fact.
-- uses: sale_lines, receipt_fact
WITH days AS (
    SELECT salesoutletno, transactiondate, count(*) AS n, sum(saleamount) AS amount
    FROM sale_lines
    GROUP BY ALL
),
repeated AS (
    SELECT salesoutlet_id, date_id, count(*) AS n, sum(saleamount) AS amount
    FROM receipt_fact
    GROUP BY ALL
)
SELECT
    salesoutletno, date_trunc('month', transactiondate)::DATE AS month_start,
    sum(days.n)::BIGINT AS line_count, sum(repeated.n)::BIGINT AS fact_rows,
    sum(days.amount)::DOUBLE AS revenue, sum(repeated.amount)::DOUBLE AS fact_revenue,
    fact_rows / line_count AS rows_per_line
FROM days
JOIN repeated
    ON salesoutlet_id IS NOT DISTINCT FROM md5(salesoutletno::VARCHAR)
    AND date_id IS NOT DISTINCT FROM md5(transactiondate::VARCHAR)
GROUP BY salesoutletno, month_start
