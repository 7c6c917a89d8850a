-- Outlet days on which a pastry's count and the tills disagree.
-- uses: latest_counts, sale_lines
WITH tills AS (
    SELECT salesoutletno, productno, transactiondate, sum(quantity)::BIGINT AS rung_up
    FROM sale_lines SEMI JOIN pastry_inventory USING (productno)
    WHERE salesoutletno IS NOT NULL AND transactiondate IS NOT NULL
    GROUP BY ALL
)
SELECT
    salesoutletno, productno, transactiondate,
    soldquantity AS counted_sold, coalesce(rung_up, 0) AS till_sold,
    coalesce(soldquantity, 0) - till_sold AS difference,
    if(soldquantity IS NULL, 'no_count', 'differs') AS status
FROM latest_counts FULL JOIN tills USING (salesoutletno, productno, transactiondate)
WHERE difference <> 0
