-- The part of the day for every time that occurs.
SELECT DISTINCT
    transactiontime,
    try_cast(regexp_extract(transactiontime, '^([0-9]{2}):', 1) AS INT) AS written_hour,
    CASE
        WHEN written_hour = 0 OR written_hour > 24 THEN NULL
        WHEN written_hour < 6 OR written_hour > 20 THEN 'night'
        WHEN written_hour < 12 THEN 'morning'
        WHEN written_hour < 16 THEN 'afternoon'
        WHEN written_hour < 21 THEN 'late-afternoon'
    END AS day_time
FROM sales_receipt
