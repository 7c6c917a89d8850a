-- Distinct pastry counts, each once per combination of its outlet, product and date rows.
-- uses: outlet_dimension, product_dimension, date_dimension
WITH counts AS (
    SELECT DISTINCT
        * EXCLUDE (uploadno, uploaddate),
        coalesce('(' || salesoutletno || ')', '-') || coalesce('(' || productno || ')', '-')
            || coalesce('(' || stoctquantity || ')', '-')
            || coalesce('(' || soldquantity || ')', '-') || coalesce('(' || waste || ')', '-')
            || coalesce('(' || wastepercentage || ')', '-')
            || coalesce('(' || transactiondate || ')', '-') AS row_label
    FROM pastry_inventory
)
SELECT *, md5(inventoryno) AS inventory_id
FROM (
    SELECT
        salesoutlet_id, product_id, stoctquantity, soldquantity, waste, wastepercentage, date_id,
        row_label || '#' || row_number() OVER (PARTITION BY row_label) AS inventoryno
    FROM counts
    LEFT JOIN outlet_dimension ON outlet_dimension.salesoutletno = counts.salesoutletno::VARCHAR
    LEFT JOIN product_dimension ON product_dimension.productno = counts.productno::VARCHAR
    LEFT JOIN date_dimension ON date_dimension.date = counts.transactiondate
)
