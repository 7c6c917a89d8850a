-- Every version of every outlet that has receipts.
SELECT DISTINCT
    salesoutletno::VARCHAR AS salesoutletno, salesoutlettype, storesquarefeet, storeaddress,
    storecity, storestateprovince, storetelephone, storepostalcode, storelongitude,
    storelatitude, neighorhood AS neighbourhood, storemanagername,
    md5(salesoutletno::VARCHAR) AS salesoutlet_id
FROM sales_receipt
