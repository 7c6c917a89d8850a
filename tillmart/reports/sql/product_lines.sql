-- Receipt facts beside each of their product and date rows, with their part of the day.
-- uses: receipt_fact, product_dimension, date_dimension, day_parts
SELECT
    *,
    product_id IS NOT NULL AND date_id IS NOT NULL AS linked,
    productcategory NOT IN ('Coffee', 'Coffee beans') AS non_coffee
FROM receipt_fact
LEFT JOIN day_parts USING (transactiontime)
LEFT JOIN product_dimension USING (product_id)
LEFT JOIN date_dimension USING (date_id)
