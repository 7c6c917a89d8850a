-- The pastry count that holds for each outlet, product and day.
SELECT *
FROM pastry_inventory
WHERE salesoutletno IS NOT NULL AND productno IS NOT NULL AND transactiondate IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY salesoutletno, productno, transactiondate
    ORDER BY
        uploaddate DESC, uploadno DESC,
        stoctquantity DESC NULLS LAST, soldquantity DESC NULLS LAST, waste DESC NULLS LAST
)
