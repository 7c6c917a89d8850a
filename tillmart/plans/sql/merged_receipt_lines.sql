-- Each sale line once, with hashed ids and the first load that has it.
SELECT
    transactionno::VARCHAR AS transactionno, transactiontime,
    md5(transactiondate::VARCHAR) AS date_id, md5(salesoutletno::VARCHAR) AS salesoutlet_id,
    md5(staffno::VARCHAR) AS staff_id, md5(customerno::VARCHAR) AS customer_id,
    md5(productno::VARCHAR) AS product_id, quantity, unitprice, saleamount,
    md5(transactionno::VARCHAR) AS transaction_id,
    min(if(uploaddate < '2024-03-01', 1, 2)) AS load_no
FROM sales_receipt
GROUP BY ALL
