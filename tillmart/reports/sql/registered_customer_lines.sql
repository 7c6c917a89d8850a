-- Lines whose customer has given a name, card or email, and all lines with a receipt number.
-- uses: customer_lines
SELECT
    count(coalesce(
        nullif(customerfirstname, 'NULL'), nullif(customersurname, 'NULL'),
        nullif(loyaltycardnumber, 'NULL'), nullif(customeremail, 'NULL')
    )) AS no_of_transactions_with_registered_customers,
    count(transactionno) AS total_no_of_transactions
FROM customer_lines
