-- Units and numbered lines per gender.
-- uses: customer_lines
SELECT sum(quantity)::BIGINT AS no_of_products, count(transactionno) AS no_of_transactions, gender
FROM customer_lines
GROUP BY ALL
