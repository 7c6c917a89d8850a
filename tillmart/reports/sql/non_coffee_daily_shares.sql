-- Each non-coffee category's share of its day's non-coffee units, rounded in whole numbers.
-- uses: product_lines
WITH daily AS (
    SELECT productcategory AS category, date, sum(quantity) AS units, sum(saleamount) AS amount
    FROM product_lines
    WHERE linked AND non_coffee
    GROUP BY ALL
),
days AS (
    SELECT date, nullif(sum(units), 0) AS day_units FROM daily GROUP BY ALL
)
SELECT
    category, date, units::DOUBLE AS quantity, amount::DOUBLE AS revenue,
    sign(units) * sign(day_units)
        * ((20000 * abs(units) + abs(day_units)) // (2 * abs(day_units))) / 100 AS percentage
FROM daily JOIN days USING (date)
