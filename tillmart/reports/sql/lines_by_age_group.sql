-- Lines per age group.
-- uses: aged_lines
SELECT count(*) AS no_of_customers, age_groups FROM aged_lines GROUP BY ALL
