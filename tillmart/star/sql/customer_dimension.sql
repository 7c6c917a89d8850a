-- Every version of every customer.
-- uses: customer_sightings
SELECT DISTINCT * EXCLUDE (transactiondate, uploaddate, uploadno) FROM customer_sightings
