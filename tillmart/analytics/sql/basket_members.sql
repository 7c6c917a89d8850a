-- The products with a positive quantity on each receipt.
SELECT DISTINCT transactionno, productno
FROM sales_receipt
WHERE transactionno IS NOT NULL AND productno IS NOT NULL AND quantity > 0
