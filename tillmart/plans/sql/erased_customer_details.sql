-- Details go from every row before October 2023 whose customer has not come since.
WITH judged AS (
    SELECT
        *,
        max(transactiondate) OVER (PARTITION BY customerno) AS last_visit,
        if(customerno IS NULL, transactiondate, last_visit) >= DATE '2023-10-01' IS NOT TRUE
            AS erased
    FROM sales_receipt
)
SELECT
    customerno,
    if(erased, 'NULL', customerfirstname) AS customerfirstname,
    if(erased, 'NULL', customersurname) AS customersurname,
    if(erased, 'NULL', customeremail) AS customeremail,
    customersince,
    if(erased, 'NULL', loyaltycardnumber) AS loyaltycardnumber,
    if(erased, NULL, dateofbirth) AS dateofbirth,
    gender, birthyear, erased, count(*) AS row_count
FROM judged
GROUP BY ALL
