-- The latest count per outlet, product and day, compared with the latest of the first load.
WITH ranked AS (
    SELECT
        *,
        struct_pack(salesoutletno, productno, transactiondate) AS shelf_day,
        struct_pack(stoctquantity, soldquantity, waste, wastepercentage) AS counted,
        row_number() OVER (
            ORDER BY
                uploaddate DESC, uploadno DESC, stoctquantity DESC NULLS LAST,
                soldquantity DESC NULLS LAST, waste DESC NULLS LAST, wastepercentage DESC NULLS LAST
        ) AS place
    FROM pastry_inventory
    WHERE salesoutletno IS NOT NULL AND productno IS NOT NULL AND transactiondate IS NOT NULL
),
earlier AS (
    SELECT * FROM ranked
    WHERE uploaddate < '2024-03-01'
    QUALIFY place = min(place) OVER (PARTITION BY shelf_day)
),
latest AS (
    SELECT * FROM ranked QUALIFY place = min(place) OVER (PARTITION BY shelf_day)
)
SELECT
    latest.* EXCLUDE (shelf_day, counted, place),
    CASE
        WHEN earlier.place IS NULL THEN 'inserted'
        WHEN earlier.counted IS DISTINCT FROM latest.counted THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM latest LEFT JOIN earlier ON earlier.shelf_day = latest.shelf_day
