-- Units and numbered lines per product category and gender.
-- uses: customer_lines, product_dimension
SELECT
    sum(quantity)::BIGINT AS no_of_products, count(transactionno) AS no_of_transactions,
    productcategory AS product_category, gender
FROM customer_lines LEFT JOIN product_dimension USING (product_id)
GROUP BY ALL
