-- Customer rows whose card is not the placeholder, and those with a customer number.
-- uses: customer_dimension
SELECT
    count(*) FILTER (loyaltycardnumber IS DISTINCT FROM 'NULL') AS no_of_loyalty_card_holders,
    count(customerno) AS no_of_registered_customers
FROM customer_dimension
