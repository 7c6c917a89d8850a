-- Lines per age.
-- uses: aged_lines
SELECT count(*) AS no_of_customers, try_cast(age AS INT) AS age FROM aged_lines GROUP BY ALL
