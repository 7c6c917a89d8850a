-- Failing rows per rule.
-- uses: sale_lines
WITH totals AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (
            transactionno IS NULL OR transactiondate IS NULL
            OR salesoutletno IS NULL OR productno IS NULL
        ) AS missing_key,
        count(*) FILTER (quantity IS NULL OR unitprice IS NULL OR saleamount IS NULL)
            AS missing_measure,
        count(*) - count(*) FILTER (
            regexp_full_match(transactiontime, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
        ) AS bad_time,
        count(*) FILTER (quantity <= 0) AS non_positive_quantity,
        count(*) FILTER (saleamount <> quantity * unitprice) AS amount_mismatch,
        count(*) FILTER (
            year <> year(transactiondate) OR monthno <> month(transactiondate)
            OR dayofmonthno <> day(transactiondate) OR weekno <> week(transactiondate)
        ) AS calendar_mismatch,
        count(*) - (SELECT count(*) FROM sale_lines) AS repeated_line
    FROM sales_receipt
)
SELECT rule_name, failed_rows, checked_rows
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_name VALUE failed_rows)
