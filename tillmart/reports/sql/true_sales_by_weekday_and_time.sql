-- Each sale line once, under the category and weekday of its product's and date's newest row.
-- uses: sale_lines, day_parts
WITH products AS (
    SELECT DISTINCT ON (productno) productno, productcategory
    FROM sales_receipt
    ORDER BY
        transactiondate DESC NULLS LAST, uploaddate DESC, uploadno DESC,
        productgroup DESC NULLS LAST, productcategory DESC NULLS LAST
),
days AS (
    SELECT DISTINCT ON (transactiondate) transactiondate, dayofweekname
    FROM sales_receipt
    ORDER BY
        uploaddate DESC, uploadno DESC, dayofweekno DESC NULLS LAST, dayofweekname DESC NULLS LAST
)
SELECT
    productcategory AS product_category, dayofweekname AS dayofweek, day_time,
    count(*) AS no_of_transactions, sum(quantity)::BIGINT AS no_of_products,
    sum(saleamount)::DOUBLE AS saleamount
FROM sale_lines
JOIN products USING (productno)
JOIN days USING (transactiondate)
LEFT JOIN day_parts USING (transactiontime)
GROUP BY ALL
