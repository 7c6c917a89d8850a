-- Every version of every product.
SELECT DISTINCT
    productno::VARCHAR AS productno, productgroup, productcategory, producttype, productname,
    productdescription, volume, unitofmeasure, currentwholesaleprice, currentretailprice,
    istaxexempt, ispromoitem, isnewproduct, md5(productno::VARCHAR) AS product_id
FROM sales_receipt
