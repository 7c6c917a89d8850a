-- All lines, units and numbered lines per age group, with a group for ages 51 to 60.
-- uses: aged_lines
SELECT
    count(*) AS no_of_customers, if(age > 50 AND age <= 60, '50-60', age_groups) AS age_groups,
    sum(quantity)::BIGINT AS no_of_products, count(transactionno) AS no_of_transactions
FROM aged_lines
GROUP BY ALL
