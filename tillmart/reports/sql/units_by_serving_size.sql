-- Units per product category and serving size.
-- uses: product_lines
SELECT
    productcategory AS product_category, volume || ' ' || unitofmeasure AS volume,
    sum(quantity)::BIGINT AS total_sold
FROM product_lines
GROUP BY ALL
