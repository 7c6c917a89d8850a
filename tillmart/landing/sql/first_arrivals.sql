-- When each required file of a delivery first came.
SELECT
    deliveryno,
    min(uploadedat) FILTER (objectkey = 'sales-reciept/SalesReciept.csv') AS receipts_at,
    min(uploadedat) FILTER (objectkey = 'sales-target/SalesTarget.csv') AS targets_at,
    min(uploadedat) FILTER (objectkey = 'pastry-inventory/PastryInventory.csv') AS counts_at
FROM upload_log
GROUP BY ALL
