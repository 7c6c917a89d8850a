-- Receipt rows per date with and without their copies.
WITH originals AS (
    SELECT * EXCLUDE (uploadno, uploaddate), count(*) AS copies, min(uploaddate) AS first_upload
    FROM sales_receipt
    GROUP BY ALL
)
SELECT
    transactiondate AS date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    sum(saleamount)::DOUBLE AS saleamount, max(first_upload) AS last_new_upload
FROM originals
GROUP BY ALL
