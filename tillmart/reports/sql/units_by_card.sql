-- Units per loyalty card.
-- uses: customer_lines
SELECT sum(quantity)::BIGINT AS no_of_products, loyaltycardnumber AS loyalty_card_number
FROM customer_lines
GROUP BY ALL
