-- Every trading day, with the calendar attributes that the tills gave it.
SELECT DISTINCT
    transactiondate AS date, dayofweekno, dayofweekname, dayofmonthno, weekno, weekname, monthno,
    monthname, quarterno, quartername, year,
    md5(transactiondate::VARCHAR) AS date_id, md5(monthname) AS month_id
FROM sales_receipt
