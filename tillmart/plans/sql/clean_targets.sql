-- Every target row.
SELECT * FROM sales_target
