-- Each goal against the revenue that counts towards it.
-- uses: latest_goals
WITH lines AS (
    SELECT DISTINCT
        transactionno, transactiontime, transactiondate, salesoutletno, staffno, customerno,
        productno, quantity, unitprice, saleamount, productgroup
    FROM sales_receipt
),
credits AS (
    SELECT
        salesoutletno, strftime(transactiondate, '%B %Y') AS monthyear, saleamount,
        unnest([
            'totalgoal',
            CASE productgroup
                WHEN 'Beans' THEN 'beans' WHEN 'Beverage' THEN 'beverage'
                WHEN 'Food' THEN 'food' WHEN 'Merchandise' THEN 'merchendise'
            END
        ]) AS goal_name
    FROM lines
),
totals AS (
    SELECT
        salesoutletno, monthyear, goal_name, goal::DOUBLE AS goal,
        coalesce(sum(saleamount), 0)::DOUBLE AS actual
    FROM latest_goals LEFT JOIN credits USING (salesoutletno, monthyear, goal_name)
    GROUP BY ALL
)
SELECT *, actual / nullif(goal, 0) AS attainment FROM totals
