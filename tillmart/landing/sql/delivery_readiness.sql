-- Which files each delivery has and lacks.
-- uses: first_arrivals
SELECT
    deliveryno,
    list_count([receipts_at, targets_at, counts_at])::INT AS files_present,
    concat_ws(
        ',',
        if(receipts_at IS NULL, 'sales-reciept/SalesReciept.csv', NULL),
        if(targets_at IS NULL, 'sales-target/SalesTarget.csv', NULL),
        if(counts_at IS NULL, 'pastry-inventory/PastryInventory.csv', NULL)
    ) AS missing_keys,
    files_present = 3 AS ready,
    if(ready, greatest(receipts_at, targets_at, counts_at), NULL) AS ready_at
FROM first_arrivals
