-- Monthly waste at the wholesale price in force on each day.
-- uses: latest_counts
WITH prices AS (
    SELECT productno AS priced, transactiondate AS since, max(currentwholesaleprice) AS price
    FROM sales_receipt
    WHERE currentwholesaleprice IS NOT NULL AND transactiondate IS NOT NULL
    GROUP BY ALL
)
SELECT
    salesoutletno, productno, date_trunc('month', transactiondate)::DATE AS month_start,
    coalesce(sum(stoctquantity), 0)::BIGINT AS stocked, coalesce(sum(waste), 0)::BIGINT AS wasted,
    coalesce(sum(waste * price), 0)::DOUBLE AS waste_cost,
    wasted / nullif(stocked, 0) AS waste_rate, count(*) - count(price) AS unpriced_days
FROM latest_counts ASOF LEFT JOIN prices ON productno = priced AND transactiondate >= since
GROUP BY salesoutletno, productno, month_start
