-- Sale lines, each once per combination of matching dimension rows.
-- uses: sale_lines, date_dimension, outlet_dimension, staff_dimension
-- uses: customer_dimension, product_dimension
SELECT
    line.transactionno::VARCHAR AS transactionno, transactiontime,
    date_id, salesoutlet_id, staff_id, customer_id, product_id, quantity, unitprice, saleamount,
    md5(line.transactionno::VARCHAR) AS transaction_id
FROM sale_lines AS line
LEFT JOIN date_dimension ON date_dimension.date = line.transactiondate
LEFT JOIN outlet_dimension ON outlet_dimension.salesoutletno = line.salesoutletno::VARCHAR
LEFT JOIN staff_dimension ON staff_dimension.staffno = line.staffno::VARCHAR
LEFT JOIN customer_dimension ON customer_dimension.customerno = line.customerno::VARCHAR
LEFT JOIN product_dimension ON product_dimension.productno = line.productno::VARCHAR
