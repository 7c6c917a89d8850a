-- List price less wholesale price per day and product name.
-- uses: product_lines
SELECT
    date, productname AS product_name,
    (sum(currentretailprice) - sum(currentwholesaleprice))::DOUBLE AS net_revenue
FROM product_lines
GROUP BY ALL
