-- Each customer's latest attributes, compared with the latest of the first load.
-- uses: customer_sightings
WITH ranked AS (
    SELECT
        * EXCLUDE (transactiondate, uploadno),
        row_number() OVER (
            ORDER BY
                transactiondate DESC NULLS LAST, uploaddate DESC, uploadno DESC,
                customerfirstname DESC NULLS LAST, customersurname DESC NULLS LAST,
                customeremail DESC NULLS LAST, customersince DESC NULLS LAST,
                loyaltycardnumber DESC NULLS LAST, dateofbirth DESC NULLS LAST,
                gender DESC NULLS LAST, birthyear DESC NULLS LAST
        ) AS place
    FROM customer_sightings
    WHERE customerno IS NOT NULL
),
earlier AS (
    SELECT * EXCLUDE (uploaddate, place) FROM ranked
    WHERE uploaddate < '2024-03-01'
    QUALIFY place = min(place) OVER (PARTITION BY customerno)
),
latest AS (
    SELECT * EXCLUDE (uploaddate, place) FROM ranked
    QUALIFY place = min(place) OVER (PARTITION BY customerno)
)
SELECT
    latest.*,
    CASE
        WHEN earlier.customerno IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM latest THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM latest LEFT JOIN earlier ON earlier.customerno = latest.customerno
