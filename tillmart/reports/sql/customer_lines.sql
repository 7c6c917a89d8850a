-- Receipt facts beside each of their customer's rows.
-- uses: receipt_fact, customer_dimension
SELECT * FROM receipt_fact LEFT JOIN customer_dimension USING (customer_id)
