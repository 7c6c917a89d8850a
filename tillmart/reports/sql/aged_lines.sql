-- Receipt facts with the customer's age in the year of the sale, and its published group.
-- uses: customer_lines, date_dimension
SELECT
    *,
    year::BIGINT - birthyear AS age,
    CASE
        WHEN age >= 51 THEN 'OVER 60'
        WHEN age >= 41 THEN '40-50'
        WHEN age >= 31 THEN '30-40'
        WHEN age >= 20 THEN '20-30'
        WHEN age IS NOT NULL THEN 'UNDER 20'
        ELSE 'NO INFO'
    END AS age_groups
FROM customer_lines LEFT JOIN date_dimension USING (date_id)
