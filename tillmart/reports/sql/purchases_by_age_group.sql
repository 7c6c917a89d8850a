-- All lines, units and numbered lines per age group.
-- uses: aged_lines
SELECT
    count(*) AS no_of_customers, age_groups,
    sum(quantity)::BIGINT AS no_of_products, count(transactionno) AS no_of_transactions
FROM aged_lines
GROUP BY ALL
