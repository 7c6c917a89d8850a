-- Lines, units and revenue per product category, weekday and part of the day.
-- uses: product_lines
SELECT
    productcategory AS product_category, dayofweekname AS dayofweek, day_time,
    count(*) AS no_of_transactions, sum(quantity)::BIGINT AS no_of_products,
    sum(saleamount)::DOUBLE AS saleamount
FROM product_lines
WHERE linked
GROUP BY ALL
