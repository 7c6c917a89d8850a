-- A new version starts whenever a product's greatest state of the day differs from the last.
WITH daily AS (
    SELECT
        productno, transactiondate, currentretailprice, currentwholesaleprice, ispromoitem,
        productcategory,
        struct_pack(currentretailprice, currentwholesaleprice, ispromoitem, productcategory)
            AS state
    FROM sales_receipt
    WHERE productno IS NOT NULL AND transactiondate IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY productno, transactiondate
        ORDER BY
            currentretailprice DESC NULLS LAST, currentwholesaleprice DESC NULLS LAST,
            ispromoitem DESC NULLS LAST, productcategory DESC NULLS LAST
    )
),
starts AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY productno ORDER BY transactiondate)
)
SELECT
    productno, (row_number() OVER over_time)::INT AS version_no,
    currentretailprice, currentwholesaleprice, ispromoitem, productcategory,
    transactiondate AS valid_from, lead(transactiondate) OVER over_time AS valid_to
FROM starts
WINDOW over_time AS (PARTITION BY productno ORDER BY transactiondate)
