-- Uploads whose sorted rows equal those of an earlier upload.
WITH lines (table_name, uploadno, uploaddate, line) AS (
    SELECT
        'sales_receipt', uploadno, uploaddate,
        row(*COLUMNS(* EXCLUDE (uploadno, uploaddate)))::VARCHAR
    FROM sales_receipt
    UNION ALL
    SELECT
        'pastry_inventory', uploadno, uploaddate,
        row(*COLUMNS(* EXCLUDE (uploadno, uploaddate)))::VARCHAR
    FROM pastry_inventory
),
uploads AS (
    SELECT table_name, uploadno, min(uploaddate) AS uploaddate, list(line ORDER BY line) AS contents
    FROM lines
    GROUP BY ALL
)
SELECT
    table_name, uploadno, uploaddate,
    first(uploadno) OVER (PARTITION BY contents ORDER BY uploaddate, uploadno) AS copy_of,
    len(contents) AS row_count
FROM uploads
QUALIFY copy_of <> uploadno
