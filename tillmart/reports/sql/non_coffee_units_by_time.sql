-- Units of non-coffee categories per part of the day.
-- uses: product_lines
SELECT day_time, productcategory AS product_category, sum(quantity)::BIGINT AS total_sold
FROM product_lines
WHERE linked AND non_coffee
GROUP BY ALL
