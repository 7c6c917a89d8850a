-- Every receipt row, with its trading date renamed.
SELECT * RENAME (transactiondate AS date) FROM sales_receipt
