-- Receipt lines without their copies.
SELECT DISTINCT
    transactionno, transactiontime, transactiondate, salesoutletno, staffno, customerno,
    productno, quantity, unitprice, saleamount
FROM sales_receipt
