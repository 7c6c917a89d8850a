-- Pairs of products in at least three baskets.
-- uses: basket_members
WITH members AS (SELECT *, count(*) OVER (PARTITION BY productno) AS n FROM basket_members)
SELECT
    a.productno AS product_a, b.productno AS product_b, count(*) AS baskets,
    count(*) / a.n AS confidence_a_to_b, count(*) / b.n AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT transactionno) FROM basket_members) / (a.n * b.n) AS lift
FROM members AS a JOIN members AS b USING (transactionno)
WHERE a.productno < b.productno
GROUP BY a.productno, b.productno, a.n, b.n
HAVING count(*) >= 3
