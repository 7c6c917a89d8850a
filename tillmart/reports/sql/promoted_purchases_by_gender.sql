-- Units and numbered lines per gender, once for each promoted version of their product.
-- uses: customer_lines, product_dimension
SELECT sum(quantity)::BIGINT AS no_of_products, count(transactionno) AS no_of_transactions, gender
FROM customer_lines
JOIN (SELECT product_id FROM product_dimension WHERE ispromoitem = 'Y') USING (product_id)
GROUP BY ALL
