-- Units and numbered lines per age group and product category.
-- uses: aged_lines, product_dimension
SELECT
    age_groups, sum(quantity)::BIGINT AS no_of_products, count(transactionno) AS no_of_transactions,
    productcategory AS product_category
FROM aged_lines LEFT JOIN product_dimension USING (product_id)
GROUP BY ALL
