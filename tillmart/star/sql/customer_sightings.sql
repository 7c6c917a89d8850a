-- The customer on each receipt row, with the birth year as a number, and when the row came.
SELECT
    customerno::VARCHAR AS customerno, customerfirstname, customersurname, customeremail,
    customersince, loyaltycardnumber, dateofbirth, gender,
    if(regexp_full_match(birthyear, ' *[+-]?[0-9]+ *'), try_cast(birthyear AS INT), NULL)
        AS birthyear,
    md5(customerno::VARCHAR) AS customer_id,
    transactiondate, uploaddate, uploadno
FROM sales_receipt
