-- Numbered lines per loyalty card.
-- uses: customer_lines
SELECT count(transactionno) AS no_of_transactions, loyaltycardnumber AS loyalty_card_number
FROM customer_lines
GROUP BY ALL
